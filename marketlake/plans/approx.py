"""Approximate dashboard metrics for very large facts.

Both use mergeable sketches that Spark combines map-side, so no step shuffles
one row per distinct id or keeps a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8% relative standard error. Small
# groups stay in the sketch's exact list/set modes, so counts below a few
# hundred are exact.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most group size / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_state(fact: DataFrame, dim_customer: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers and orders per customer state (null a group)."""
    joined = fact.select("customer_id", "order_id").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id", "inner")
    return (joined.groupBy(F.col("customer_state").alias("state_code"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("orders"))
            .select("state_code", F.col("customers").cast("long"), F.col("orders").cast("long")))


def approx_price_quartiles(fact: DataFrame, dim_product: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per English category (null a group): exact item count and approximate price quartiles.

    Each quartile is one of the group's prices, within ``1 / accuracy`` of the
    group size of the exact rank.
    """
    joined = fact.select("product_id", "price").join(
        dim_product.select("product_id", F.col("product_category_name_english").alias("category")),
        "product_id", "inner")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select("category", "items",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p25"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[2].cast("decimal(18,2)").alias("p75")))
