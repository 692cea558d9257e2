"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one customer that one task pairs with all others of that customer.
BASKET_BLOCK = 1000


def bought_together(purchases: DataFrame, top: int = 10, block: int = BASKET_BLOCK) -> DataFrame:
    """For every product, the ``top`` others that most of its buyers also bought.

    ``purchases`` has ``customer_id`` and ``product_id``; repeats count once and rows
    without either don't count.  Most shared buyers come first, ties by the smaller id.

    Every customer counts with all purchases.  Someone with very many is cut into blocks
    of products, each paired with the rest by another task.  Pairs are counted where they
    arise, so only one count per pair and task is shuffled.

    Columns: product_id, rank, other_product_id, shared_buyers, buyers, share.
    """
    bought = purchases.select("customer_id", "product_id").dropna().distinct()
    blocks = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    sized = bought.join(blocks, "customer_id")
    one = sized.select("customer_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), "blocks").alias("block"))
    other = sized.select("customer_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = one.join(other, ["customer_id", "block"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers"))

    directions = F.array(
        *[F.struct(F.col(p).alias("product_id"), F.col(q).alias("other_product_id")) for p, q in (("a", "b"), ("b", "a"))]
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    ranked = pairs.select("shared_buyers", F.inline(directions)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return ranked.join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_buyers", "buyers", (F.col("shared_buyers") / F.col("buyers")).alias("share")
    )
