"""Which further products to offer a customer, by what owners of its products also own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cross_sell_offers(snapshot: DataFrame, candidates: DataFrame) -> DataFrame:
    """Products that each candidate lacks, strongest first: (customer_id, product,
    strength, position).

    strength is the greatest share, over the products the candidate owns, of that product's
    owners in `snapshot` who also own the offered one. Customers with equal baskets are
    counted and answered together, so work grows with the number of different baskets.
    """
    basket = F.array_sort(F.array_distinct("package_products")).alias("basket")
    owned = (snapshot.select(basket).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
             .select("basket", "n", F.explode("basket").alias("owned")))
    owners = owned.groupBy("owned").agg(F.sum("n").alias("owners"))
    both = (owned.select("n", "owned", F.explode("basket").alias("product"))
            .filter(F.col("product") != F.col("owned"))
            .groupBy("owned", "product").agg(F.sum("n").alias("both")))
    shares = both.join(owners, "owned").select(
        "owned", "product", (F.col("both") / F.col("owners")).alias("share"))

    wanted = candidates.select("customer_id", basket)
    held = wanted.select("basket").distinct().select("basket", F.explode("basket").alias("owned"))
    offers = (held.join(shares, "owned")
              .filter(~F.array_contains("basket", F.col("product")))
              .groupBy("basket", "product").agg(F.max("share").alias("strength")))
    order = Window.partitionBy("basket").orderBy(F.desc("strength"), "product")
    ranked = offers.withColumn("position", F.row_number().over(order))
    return wanted.join(ranked, "basket").select("customer_id", "product", "strength", "position")
