"""Sales fact and aggregate jobs over a landing folder.

Each function takes ``(spark, folder)``.  The fact and the aggregate come
from a full replay of every export (dimensions first in each run); reports
read the replayed tables.  Roll-ups aggregate the fact to (month, key)
before joining dimensions, so a hot store or product is pre-aggregated
map-side and never reaches a join or a final aggregation as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import run_timestamp as time_literal
from starloom.functions.columns import month_label as label_month
from starloom.functions.columns import null_safe_differs
from starloom.functions.columns import round_to_whole as whole
from starloom.operators import facts as FX
from starloom.operators.baskets import bought_together
from starloom.operators.keys import active_rows
from starloom.operators.keys import star_lookup as resolve_sales
from starloom.plans.context import landing, opening_run, union_all, warehouse
from starloom.plans.warehouse import AGGREGATE, FACT, lookup_sizes
from starloom.sources.landing import snapshot_scan
from starloom.sources.layers import deduplicate_by_id
from starloom.specs import SALES, dimension_spec


def _latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    newest = land.export_times(["sales"])[-1]
    return snapshot_scan(land.source("sales"), newest, SALES.snapshot_columns)


def sales_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact after every export: current keys, latest measures,
    sales gone from the source kept."""
    return warehouse(spark, folder).state[FACT].select(*SALES.fact_columns)


def monthly_aggregate_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every aggregate row appended by every run; unchanged totals recur per run."""
    return warehouse(spark, folder).state[AGGREGATE].select(*SALES.aggregate_columns)


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the newest run writes: updates of known sales and inserts."""
    runs = warehouse(spark, folder).runs
    newest = runs[-1]
    before = runs[-2].tables[FACT] if len(runs) > 1 else FX.empty_fact(spark)
    resolved = resolve_sales(
        newest.staged["sales"], newest.tables["store"], newest.tables["product"], newest.tables["customer"], **lookup_sizes(newest)
    )
    merged = FX.fact_upsert(before, resolved, newest.export_ts)
    return merged.where(F.col("outcome") != FX.UNTOUCHED).select(
        "source_id", "outcome", *[c for c in SALES.fact_columns if c != "source_id"]
    )


def stamp_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """When each sale first entered the fact."""
    return warehouse(spark, folder).state[FACT].select("source_id", "load_date")


def star_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Newest export's sales resolved to current store, product and customer keys."""
    replayed = warehouse(spark, folder)
    newest = replayed.runs[-1]
    s = replayed.state
    out = resolve_sales(newest.staged["sales"], s["store"], s["product"], s["customer"], **lookup_sizes(newest))
    return out.select(
        "source_id", "store_id_sk", "product_id_sk", "customer_id_sk",
        F.col("customer_id_sk").isNotNull().alias("has_customer"),
        "transaction_time", "quantity", "amount", "discount",
    )


def monthly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean month-by-store totals of the newest run, without appended repeats."""
    replayed = warehouse(spark, folder)
    newest = replayed.runs[-1]
    return FX.monthly_store_sales(newest.staged["sales"], newest.tables["store"]).select(
        "month", "store_source_id", "store_id_sk", "amount", "discount"
    )


def append_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the newest run appends to the aggregate."""
    return warehouse(spark, folder).runs[-1].appended.select(*SALES.aggregate_columns)


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar month ('yyyy-MM') of each sale in the newest export."""
    return _latest_sales(spark, folder).select("id", label_month("transaction_time").alias("month"))


def round_to_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month of the newest export: the exact sum and its whole-unit rounding."""
    sales = _latest_sales(spark, folder)
    totals = sales.groupBy("store_id", label_month("transaction_time").alias("month")).agg(
        F.sum("amount").alias("amount_cents")
    )
    return totals.select(
        "store_id", "month",
        F.col("amount_cents").cast("decimal(30,2)").alias("amount_cents"),
        whole("amount_cents").alias("amount_whole"),
    )


def skipped_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales each run skipped because the store or product had no active row."""
    replayed = warehouse(spark, folder)
    frames = []
    for run in replayed.runs:
        stores = active_rows(run.tables["store"]).select(F.col("source_id").alias("_st"), F.lit(True).alias("_has_st"))
        products = active_rows(run.tables["product"]).select(F.col("source_id").alias("_pr"), F.lit(True).alias("_has_pr"))
        checked = (
            run.staged["sales"].select("id", "store_id", "product_id")
            .join(stores, F.col("store_id") == F.col("_st"), "left")
            .join(products, F.col("product_id") == F.col("_pr"), "left")
        )
        frames.append(
            checked.select(
                time_literal(run.export_ts).alias("run_ts"),
                "id",
                F.col("_has_st").isNull().alias("missing_store"),
                F.col("_has_pr").isNull().alias("missing_product"),
            ).where(F.col("missing_store") | F.col("missing_product"))
        )
    return union_all(frames)


def removed_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose sale is gone from the newest export (the loader keeps them)."""
    replayed = warehouse(spark, folder)
    newest = replayed.runs[-1].staged["sales"].select(F.col("id").alias("_id"))
    fact = replayed.state[FACT]
    return fact.join(newest, F.col("source_id") == F.col("_id"), "left_anti").select(
        "source_id", "amount", "load_date"
    )


def aggregate_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Month-store groups the appended aggregate holds more than once."""
    replayed = warehouse(spark, folder)
    agg = replayed.state[AGGREGATE]
    groups = agg.groupBy("month", "store_id_sk").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("distinct_amounts"),
    ).where(F.col("copies") >= 2)
    stores = replayed.state["store"].select(F.col("id_sk").alias("_sk"), F.col("source_id").alias("store_source_id"))
    return groups.join(stores, F.col("store_id_sk") == F.col("_sk"), "left").select(
        "month", "store_source_id", "store_id_sk",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("distinct_amounts").cast("bigint").alias("distinct_amounts"),
    )


def _with_store_source(rows: DataFrame, store_dim: DataFrame) -> DataFrame:
    stores = store_dim.select(F.col("id_sk").alias("_sk"), F.col("source_id").alias("store_source_id"))
    return rows.join(stores, F.col("store_id_sk") == F.col("_sk"), "left").drop("_sk")


def latest_monthly_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest run's aggregate rows only: one per month and store."""
    replayed = warehouse(spark, folder)
    appended = _with_store_source(replayed.runs[-1].appended, replayed.state["store"])
    return appended.select("month", "store_source_id", "amount", "discount")


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Fact amounts and sale counts per month, region and country."""
    s = warehouse(spark, folder).state
    pre = s[FACT].groupBy(label_month("transaction_time").alias("month"), "store_id_sk").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("sales")
    )
    store = s["store"].select(F.col("id_sk").alias("_st"), F.col("region_id_sk").alias("_rsk"))
    region = s["region"].select(
        F.col("id_sk").alias("_r"), F.col("source_id").alias("region_source_id"), F.col("country_id_sk").alias("_csk")
    )
    country = s["country"].select(F.col("id_sk").alias("_c"), F.col("source_id").alias("country_source_id"))
    joined = (
        pre.join(store, F.col("store_id_sk") == F.col("_st"), "left")
        .join(region, F.col("_rsk") == F.col("_r"), "left")
        .join(country, F.col("_csk") == F.col("_c"), "left")
    )
    return joined.groupBy("month", "region_source_id", "country_source_id").agg(
        F.sum("amount").cast("decimal(30,2)").alias("amount"), F.sum("sales").cast("bigint").alias("sales")
    )


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fact amounts, quantities and sale counts per month and category."""
    s = warehouse(spark, folder).state
    pre = s[FACT].groupBy(label_month("transaction_time").alias("month"), "product_id_sk").agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("sales")
    )
    product = s["product"].select(F.col("id_sk").alias("_p"), F.col("subcategory_id_sk").alias("_ssk"))
    sub = s["subcategory"].select(F.col("id_sk").alias("_s"), F.col("category_id_sk").alias("_csk"))
    cat = s["category"].select(F.col("id_sk").alias("_c"), F.col("source_id").alias("category_source_id"))
    joined = (
        pre.join(product, F.col("product_id_sk") == F.col("_p"), "left")
        .join(sub, F.col("_ssk") == F.col("_s"), "left")
        .join(cat, F.col("_csk") == F.col("_c"), "left")
    )
    return joined.groupBy("month", "category_source_id").agg(
        F.sum("amount").cast("decimal(30,2)").alias("amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").cast("bigint").alias("sales"),
    )


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer: sales, total amount and discount, latest sale time."""
    s = warehouse(spark, folder).state
    pre = s[FACT].where(F.col("customer_id_sk").isNotNull()).groupBy("customer_id_sk").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.sum("discount").alias("discount"),
        F.max("transaction_time").alias("last_time"),
    )
    customers = s["customer"].select(F.col("id_sk").alias("_c"), F.col("source_id").alias("customer_source_id"))
    joined = pre.join(customers, F.col("customer_id_sk") == F.col("_c"), "inner")
    return joined.groupBy("customer_source_id").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("amount").cast("decimal(30,2)").alias("amount"),
        F.sum("discount").cast("decimal(30,2)").alias("discount"),
        F.max("last_time").alias("last_time"),
    )


def fact_aggregate_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Month-store totals where the newest aggregate rows and the fact disagree.

    The aggregate counts every sale with an active store, the fact only
    sales whose product was active too, so the differences expose sales only
    the aggregate counted.
    """
    replayed = warehouse(spark, folder)
    newest = replayed.runs[-1]
    store = replayed.state["store"]
    exported = newest.staged["sales"].select(F.col("id").alias("_id"))
    fact = replayed.state[FACT].join(exported, F.col("source_id") == F.col("_id"), "left_semi")
    fact_side = (
        _with_store_source(
            fact.groupBy(label_month("transaction_time").alias("month"), "store_id_sk").agg(
                F.sum("amount").alias("_amount")
            ),
            store,
        )
        .groupBy("month", "store_source_id")
        .agg(whole(F.sum("_amount")).alias("fact_amount"))
    )
    agg_side = _with_store_source(newest.appended, store).groupBy("month", "store_source_id").agg(
        F.sum("amount").cast("decimal(38,0)").alias("agg_amount"), F.count(F.lit(1)).alias("_rows")
    )
    f = fact_side.select(F.col("month").alias("f_month"), F.col("store_source_id").alias("f_store"), "fact_amount", F.lit(True).alias("_f"))
    a = agg_side.select(F.col("month").alias("a_month"), F.col("store_source_id").alias("a_store"), "agg_amount", F.lit(True).alias("_a"))
    joined = f.join(
        a, F.col("f_month").eqNullSafe(F.col("a_month")) & F.col("f_store").eqNullSafe(F.col("a_store")), "full_outer"
    )
    differs = F.col("_f").isNull() | F.col("_a").isNull() | null_safe_differs(F.col("fact_amount"), F.col("agg_amount"))
    return joined.where(differs).select(
        F.coalesce("f_month", "a_month").alias("month"),
        F.coalesce("f_store", "a_store").alias("store_source_id"),
        "fact_amount",
        "agg_amount",
    )


def dimension_as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the store, product and customer versions valid at its
    transaction time, rather than the current ones.

    A version is valid from the run that opened it until it was closed; a
    member's first version also covers all earlier times.  The references are
    those of the newest export that holds the sale, the time is the newest
    known one.  Validity only changes at run times, so each version is spread
    over the run periods it covers and sales join on (member, period): an
    equi-join with one match at most, no range join.
    """
    replayed = warehouse(spark, folder)
    run_times = [r.export_ts for r in replayed.runs]
    boundaries = F.array(*[time_literal(t) for t in run_times])

    def period(c: F.Column) -> F.Column:
        return F.size(F.filter(boundaries, lambda b: b <= c))

    references = ("store_id", "product_id", "customer_id")
    known = F.col("transaction_time").isNotNull()
    rows = landing(spark, folder).source("sales").select("id", *references, "transaction_time", "export_ts")
    out = rows.groupBy("id").agg(
        F.max_by("transaction_time", F.when(known, F.col("export_ts"))).alias("transaction_time"),
        *[F.max_by(c, "export_ts").alias(c) for c in references],
    ).withColumn("_period", F.when(known, period(F.col("transaction_time"))))
    for ref in references:
        name = ref.removesuffix("_id")
        dim = replayed.state[name]
        first = F.min("id_sk").over(Window.partitionBy("source_id")) == F.col("id_sk")
        versions = dim.select(
            F.col("source_id").alias("_member"),
            F.col("id_sk").alias(f"{name}_id_sk"),
            opening_run(replayed.runs, name).alias(f"{name}_opened"),
            first.alias("_first"),
            F.when(F.col("close_date").isNull(), len(run_times)).otherwise(period(F.col("close_date")) - 1).alias("_until"),
        ).select(
            "_member", f"{name}_id_sk", f"{name}_opened",
            F.explode(
                F.sequence(F.when(F.col("_first"), 0).otherwise(period(F.col(f"{name}_opened"))), F.col("_until"))
            ).alias("_valid"),
        )
        out = out.join(
            versions, (F.col(ref) == F.col("_member")) & (F.col("_period") == F.col("_valid")), "left"
        ).drop("_member", "_valid")
    return out.select(
        "id", "transaction_time", *[f"{r.removesuffix('_id')}{c}" for r in references for c in ("_id_sk", "_opened")]
    )


def sales_version_at_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with the run that last resolved it and the store, product
    and customer versions it holds since then."""
    replayed = warehouse(spark, folder)
    resolved = [
        resolve_sales(run.staged["sales"], *[run.tables[n] for n in ("store", "product", "customer")], **lookup_sizes(run)).select(
            "source_id", time_literal(run.export_ts).alias("run_ts")
        )
        for run in replayed.runs
    ]
    last = union_all(resolved).groupBy("source_id").agg(F.max("run_ts").alias("run_ts"))
    out = replayed.state[FACT].join(last, "source_id", "left")
    columns = ["source_id", "run_ts"]
    for name in ("store", "product", "customer"):
        versions = replayed.state[name].select(
            F.col("id_sk").alias("_sk"), F.col("source_id").alias(f"{name}_id"),
            opening_run(replayed.runs, name).alias(f"{name}_opened"),
        )
        out = out.join(versions, F.col(f"{name}_id_sk") == F.col("_sk"), "left").drop("_sk")
        columns += [f"{name}_id_sk", f"{name}_id", f"{name}_opened"]
    return out.select(*columns)


def sales_wide_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with the names of its store, region, country, product,
    subcategory, category and customer; a missing link leaves NULL names.

    Stores come last: they are few enough to broadcast, so their texts are never
    shuffled with the sales.
    """
    state = warehouse(spark, folder).state

    def named(name: str) -> DataFrame:
        """A dimension's keys and texts, with those of the levels above it."""
        spec = dimension_spec(name)
        rows = state[name].withColumnRenamed("id_sk", f"_{name}_sk")
        if not spec.parent:
            return rows.select(f"_{name}_sk", *spec.attributes)
        above = named(spec.parent)
        rows = rows.select(f"_{name}_sk", F.col(spec.parent_sk).alias("_up"), *spec.attributes)
        return rows.join(above, F.col("_up") == F.col(f"_{spec.parent}_sk"), "left").drop("_up", f"_{spec.parent}_sk")

    out = state[FACT]
    for name in ("product", "customer", "store"):
        out = out.join(named(name), F.col(f"{name}_id_sk") == F.col(f"_{name}_sk"), "left")
    return out.select(
        "source_id", "transaction_time", "store_desc", "region_desc", "country_desc", "product_desc",
        "subcategory_desc", "category_desc", *dimension_spec("customer").attributes[:3],
        "quantity", "amount", "discount",
    )


MONTHLY_RESTATEMENT_BRIDGE_SQL = """
WITH r AS (
  SELECT DISTINCT export_ts, id, strftime(transaction_time, '%Y-%m') AS month, coalesce(amount, 0) AS amount
  FROM src_sales
),
steps AS (
  SELECT export_ts, lag(export_ts) OVER (ORDER BY export_ts) AS before_ts
  FROM (SELECT DISTINCT export_ts FROM src_sales)
),
now AS (SELECT s.export_ts, r.id, r.month, r.amount FROM steps s JOIN r ON r.export_ts = s.export_ts),
past AS (SELECT s.export_ts, r.id, r.month, r.amount FROM steps s JOIN r ON r.export_ts = s.before_ts),
pairs AS (
  SELECT coalesce(n.export_ts, p.export_ts) AS export_ts, coalesce(n.month, p.month) AS month,
         n.amount AS new, p.amount AS old
  FROM now n FULL JOIN past p
    ON n.export_ts = p.export_ts AND n.id = p.id AND n.month IS NOT DISTINCT FROM p.month
)
SELECT export_ts, month,
       CAST(coalesce(sum(old), 0) AS DECIMAL(30,2)) AS opening,
       CAST(coalesce(sum(new) FILTER (WHERE old IS NULL), 0) AS DECIMAL(30,2)) AS added,
       CAST(coalesce(sum(old) FILTER (WHERE new IS NULL), 0) AS DECIMAL(30,2)) AS removed,
       CAST(coalesce(sum(new - old), 0) AS DECIMAL(30,2)) AS corrected,
       CAST(coalesce(sum(new), 0) AS DECIMAL(30,2)) AS closing
FROM pairs GROUP BY 1, 2
"""


def monthly_restatement_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and month, how the sales total moved since the export before:
    sales added, sales removed and amounts corrected.

    Each row counts in its own export and as the past of the next one, so one
    aggregation by (export, month, id) pairs them without a join, and copies of
    a row collapse in it.
    """
    land = landing(spark, folder)
    exports = F.array(*[time_literal(t) for t in land.export_times(["sales"])])
    amount = F.coalesce("amount", F.lit(0).cast("decimal(20,2)"))
    following = F.array_min(F.filter(exports, lambda t: t > F.col("export_ts")))
    roles = F.array(
        F.struct(F.col("export_ts").alias("export_ts"), amount.alias("new"), F.lit(None).cast("decimal(20,2)").alias("old")),
        F.struct(following.alias("export_ts"), F.lit(None).cast("decimal(20,2)").alias("new"), amount.alias("old")),
    )
    rows = land.source("sales").select("id", label_month("transaction_time").alias("month"), F.explode(roles).alias("r"))
    paired = (
        rows.select("id", "month", "r.*").where(F.col("export_ts").isNotNull())
        .groupBy("export_ts", "month", "id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(30,2)")

    new, old = F.col("new"), F.col("old")
    return paired.groupBy("export_ts", "month").agg(
        total(old).alias("opening"),
        total(F.when(old.isNull(), new)).alias("added"),
        total(F.when(new.isNull(), old)).alias("removed"),
        total(new - old).alias("corrected"),
        total(new).alias("closing"),
    )


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales first exported after the export whose period holds their time.

    A sale's time is the one its newest export with a known time carries.
    """
    land = landing(spark, folder)
    exports = land.export_times(["sales"])
    boundaries = F.array(*[time_literal(t) for t in exports])
    rows = land.source("sales").select("id", "transaction_time", "export_ts")
    known = F.col("transaction_time").isNotNull()
    first = rows.groupBy("id").agg(
        F.min("export_ts").alias("first_seen"),
        F.max_by("transaction_time", F.when(known, F.col("export_ts"))).alias("transaction_time"),
    )
    due = F.array_min(F.filter(boundaries, lambda b: b > F.col("transaction_time")))
    return (
        first.where(F.col("transaction_time").isNotNull())
        .select("id", "transaction_time", due.alias("due"), "first_seen")
        .where(F.col("due").isNotNull() & (F.col("first_seen") > F.col("due")))
    )


def sales_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose quantity, amount or discount changed between consecutive exports."""
    land = landing(spark, folder)
    exports = land.export_times(["sales"])
    nxt = spark.createDataFrame(
        list(zip(exports[:-1], exports[1:], strict=True)), "export_ts timestamp_ntz, next_ts timestamp_ntz"
    )
    rows = deduplicate_by_id(land.source("sales").select(*SALES.snapshot_columns, "export_ts"), SALES, ("export_ts",))
    earlier = rows.join(F.broadcast(nxt), "export_ts").select(
        "id", F.col("next_ts").alias("export_ts"),
        F.col("quantity").alias("old_quantity"), F.col("amount").alias("old_amount"), F.col("discount").alias("old_discount"),
    )
    later = rows.select(
        "id", "export_ts", F.col("quantity").alias("new_quantity"),
        F.col("amount").alias("new_amount"), F.col("discount").alias("new_discount"),
    )
    both = later.join(earlier, ["id", "export_ts"], "inner")
    changed = (
        null_safe_differs(F.col("old_quantity"), F.col("new_quantity"))
        | null_safe_differs(F.col("old_amount"), F.col("new_amount"))
        | null_safe_differs(F.col("old_discount"), F.col("new_discount"))
    )
    return both.where(changed).select(
        "id", "export_ts", "old_amount", "new_amount", "old_quantity", "new_quantity"
    )


MONTH_LABEL_SQL = """
SELECT DISTINCT id, strftime(transaction_time, '%Y-%m') AS month
FROM src_sales
WHERE export_ts = (SELECT max(export_ts) FROM src_sales)
"""

ROUND_TO_WHOLE_SQL = """
SELECT store_id, strftime(transaction_time, '%Y-%m') AS month,
       CAST(sum(amount) AS DECIMAL(30,2)) AS amount_cents,
       CAST(round(sum(amount), 0) AS DECIMAL(38,0)) AS amount_whole
FROM (SELECT DISTINCT id, store_id, product_id, customer_id, transaction_time, quantity, amount, discount
      FROM src_sales WHERE export_ts = (SELECT max(export_ts) FROM src_sales))
GROUP BY 1, 2
"""

LATE_SALES_REPORT_SQL = """
WITH exports AS (SELECT DISTINCT export_ts FROM src_sales),
first AS (
  SELECT id, min(export_ts) AS first_seen,
         (array_agg(transaction_time ORDER BY export_ts DESC)
            FILTER (WHERE transaction_time IS NOT NULL))[1] AS transaction_time
  FROM src_sales GROUP BY id
),
due AS (
  SELECT f.id, f.transaction_time, f.first_seen,
         (SELECT min(e.export_ts) FROM exports e WHERE e.export_ts > f.transaction_time) AS due
  FROM first f WHERE f.transaction_time IS NOT NULL
)
SELECT id, transaction_time, due, first_seen FROM due
WHERE due IS NOT NULL AND first_seen > due
"""

SALES_CORRECTIONS_SQL = """
WITH pairs AS (
  SELECT export_ts, lead(export_ts) OVER (ORDER BY export_ts) AS next_ts
  FROM (SELECT DISTINCT export_ts FROM src_sales)
),
r AS (SELECT DISTINCT id, quantity, amount, discount, export_ts FROM src_sales)
SELECT l.id, l.export_ts, o.amount AS old_amount, l.amount AS new_amount,
       o.quantity AS old_quantity, l.quantity AS new_quantity
FROM pairs p
JOIN r o ON o.export_ts = p.export_ts
JOIN r l ON l.export_ts = p.next_ts AND l.id = o.id
WHERE o.quantity IS DISTINCT FROM l.quantity
   OR o.amount IS DISTINCT FROM l.amount
   OR o.discount IS DISTINCT FROM l.discount
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the ten others that most of its buyers also bought.

    All versions of a product or customer count as one.  Returns and walk-in buyers don't count.
    """
    state = warehouse(spark, folder).state
    sales = state[FACT].where("quantity > 0 AND customer_id_sk IS NOT NULL").select("customer_id_sk", "product_id_sk")
    for name in ("customer", "product"):
        members = state[name].select(F.col("id_sk").alias(f"{name}_id_sk"), F.col("source_id").alias(f"{name}_id"))
        sales = sales.join(members, f"{name}_id_sk")
    return bought_together(sales)


def fact_key_repoint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, fact rows whose store, product or customer key the upsert changed.

    Old sales still exported are re-pointed to the current versions each run,
    and a closed customer's key becomes NULL; this lists every such change
    with the keys before and after.
    """
    runs = warehouse(spark, folder).runs
    frames = []
    for before, after in zip(runs[:-1], runs[1:], strict=True):
        keys = ("store_id_sk", "product_id_sk", "customer_id_sk")
        old = before.tables[FACT].select("source_id", *[F.col(k).alias(f"old_{k}") for k in keys])
        new = after.tables[FACT].select("source_id", *[F.col(k).alias(f"new_{k}") for k in keys])
        changed = F.lit(False)
        for k in keys:
            changed = changed | null_safe_differs(F.col(f"old_{k}"), F.col(f"new_{k}"))
        frames.append(
            new.join(old, "source_id", "inner").where(changed).select(
                time_literal(after.export_ts).alias("run_ts"),
                "source_id",
                *[c for k in keys for c in (f"old_{k}", f"new_{k}")],
            )
        )
    if not frames:
        schema = "run_ts timestamp_ntz, source_id bigint, " + ", ".join(
            f"{p}_{k} bigint" for k in ("store_id_sk", "product_id_sk", "customer_id_sk") for p in ("old", "new")
        )
        return spark.createDataFrame([], schema)
    return union_all(frames)
