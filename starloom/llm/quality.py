"""Quality rules: fixed text rules, then importance weights from hashed n-grams.

Every text becomes a bag of hashed words and word pairs. Two multinomials over
the hash buckets are estimated: one from documents that people marked as good
(the target), one from all documents (the raw corpus). A document's score is the
mean log-likelihood ratio of its n-grams between the two. Documents that read
like the target score near or above 0, junk scores far below. A document is kept
if it passes the fixed rules and its score reaches a fixed threshold, so the same
text always gets the same verdict from the same statistics.

Everything runs as DataFrame expressions. The only data that reaches every task
are the bucket weights (one number per bucket) and a bounded sample of marked ids.

Defined results: a NULL, empty or blank text has 0 words and fails the rules.
Repeated rows are each judged. Without any marked document the target equals the
raw corpus, all scores are 0 and only the fixed rules decide. Other columns,
whatever their names, pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets of the n-grams of a small corpus, a power of two.
BUCKETS = 1 << 14
#: Documents up to which these buckets serve. Eight times as many get twice the buckets.
SMALL_CORPUS = 64_000
#: Pseudo-count that each bucket gets, spread as the raw corpus is.
SMOOTHING = 20.0
#: Mean log-likelihood ratio that a document must reach.
THRESHOLD = -0.04
#: Marked documents that the target is estimated from, at most.
TARGET_DOCUMENTS = 20_000
MIN_WORDS = 50

WORD = r"[^\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _neighbours(column: str, n: int) -> Column:
    """A struct for each run of n neighbouring elements of an array."""
    runs = F.greatest(F.size(column) - (n - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(column, k + 1, runs) for k in range(n)])


def _hashed(elements: str | Column) -> Column:
    return F.transform(elements, lambda x: F.xxhash64(x))


def ngrams(hashes: str) -> Column:
    """Hashes of all words and all pairs of neighbours, with repeats."""
    return F.concat(hashes, _hashed(_neighbours(hashes, 2)))


def repeated_words(runs: str) -> Column:
    """Words inside three-word windows that occur twice or more in the text,
    from the array of the windows' hashes.

    Sorting windows with their places brings equal ones together. In texts of
    under 4096 windows, 52 bits of the hash and the place share one plain number,
    which sorts faster. Longer texts have too many pairs of windows for a shortened
    hash to tell them apart, so the whole one is sorted beside the place.
    """
    n = F.size(runs)

    def covered(keyed: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
        # An array around the sorted array, so that it is computed once for both slices.
        twins = F.flatten(
            F.transform(
                F.array(F.sort_array(keyed)),
                lambda k: F.filter(
                    F.arrays_zip(F.slice(k, 1, n - 1).alias("a"), F.slice(k, 2, n - 1).alias("b")),
                    lambda x: same(x["a"], x["b"]),
                ),
            )
        )
        starts = F.sort_array(F.array_distinct(F.flatten(F.transform(twins, lambda x: F.array(place(x["a"]), place(x["b"]))))))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
            lambda a, p: F.struct(
                (p + 3).alias("end"), (a["total"] + p + 3 - F.greatest(a["end"], p)).alias("total")
            ),
            lambda a: a["total"],
        )

    short = covered(
        F.transform(runs, lambda h, i: h.bitwiseAND(-4096).bitwiseOR(i.cast("long"))),
        lambda a, b: a.bitwiseXOR(b).bitwiseAND(-4096) == 0,
        lambda x: x.bitwiseAND(4095),
    )
    long = covered(
        F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place"))),
        lambda a, b: a["hash"] == b["hash"],
        lambda x: x["place"],
    )
    repeated = F.size(F.array_distinct(runs)) < n
    return F.when(repeated & (n < 4096), short).when(repeated, long).otherwise(F.lit(0).cast("long"))


def bucket_count(documents: int) -> int:
    """Buckets for a corpus: they grow with its cube root, as larger corpora have more
    different n-grams, while the weights must still fit into every task."""
    buckets, enough = BUCKETS, SMALL_CORPUS
    while documents > enough:
        buckets, enough = 2 * buckets, 8 * enough
    return buckets


def ngram_weights(documents: DataFrame, target_ids: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row with one array: log-likelihood ratio of every bucket.

    Counts cover all documents. They are summed per task before the shuffle, so
    only one row per bucket and task moves, however large or uneven the corpus.
    """
    buckets = buckets or bucket_count(documents.count())
    marked = target_ids.select(F.col("doc_id").alias("marked_id")).distinct()
    counts = (
        documents.select("doc_id", _hashed(_words(F.col("text"))).alias("hashes"))
        .join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id"), "left")
        .select(F.col("marked_id").isNotNull().cast("long").alias("good"), F.explode_outer(ngrams("hashes")).alias("ngram"))
        .where("ngram is not null")
        .groupBy(F.col("ngram").bitwiseAND(buckets - 1).cast("int").alias("bucket"))
        .agg(F.count("*").alias("raw"), F.sum("good").alias("good"))
    )
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(counts, "bucket", "left").select(
        "bucket", (F.coalesce("raw", F.lit(0)) + 1).alias("raw"), F.coalesce("good", F.lit(0)).alias("good")
    )
    total = rows.agg(
        F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"),
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("rows"),
    )
    share = lambda r: r["raw"] / F.col("n_raw")
    return total.select(
        F.transform(
            "rows",
            lambda r: F.log((r["good"] + SMOOTHING * buckets * share(r)) / (F.col("n_good") + SMOOTHING * buckets)) - F.log(share(r)),
        ).alias("weights")
    )


def judge(documents: DataFrame, weights: list[float], threshold: float = THRESHOLD, name: str = "quality") -> DataFrame:
    """The documents with one more column `name`: a struct of the rule figures,
    the score and the verdict. An older column of that name is replaced."""
    ratio = F.from_json(F.lit(str(weights)), "array<double>")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"))
    lines = rows.select("row", text.alias("text"), _words(text).alias("words"), F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    hashed = lines.select("*", _hashed("words").alias("hashes"))
    figures = hashed.select("*", _hashed(_neighbours("hashes", 3)).alias("runs")).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("runs").alias("n_repeat_words"),
        ngrams("hashes").alias("ngrams"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    score = F.aggregate(
        "ngrams", F.lit(0.0), lambda a, h: a + F.get(ratio, h.bitwiseAND(len(weights) - 1).cast("int"))
    ) / F.greatest(F.size("ngrams"), F.lit(1))
    scored = figures.withColumns({"base_failed": failed, "score": score})
    verdict = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"), "score",
    )
    return scored.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c != name], verdict.alias(name))


def target_sample(labels: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Ids of documents marked good and not toxic, at most `most`, chosen by hash."""
    return (
        labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
        .select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )


def judge_by_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate the weights from the documents and their labels, then judge all."""
    weights = ngram_weights(documents, target_sample(labels)).first()["weights"]
    return judge(documents, weights)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures, score and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_by_labels(documents, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", "quality.*")


def drop_rejected(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    # The whole row travels in one column, so its own columns may have any names.
    rows = documents.select("doc_id", "text", F.struct("*").alias("document"))
    judged = judge_by_labels(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    # A plain filter would be moved below the rules, which would then run for it once more
    # for each place where the verdict uses them.
    kept = judged.select(F.explode_outer(F.when(F.col("quality.kept"), F.array("document"))).alias("document"))
    return kept.where("document is not null").select("document.*")
