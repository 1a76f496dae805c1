"""Dashboard metrics over the item fact.

Every metric takes the fact (and the dimensions it needs) plus optional
``start`` and ``end`` purchase dates (inclusive). When either is set, undated
rows are excluded. "Revenue" is the sum of ``total_item_value``: freight and
every order status included.

Joins to a dimension are many-to-one, so each metric first aggregates the
fact to the dimension's grain and then joins: the shuffle carries one row per
product, order or customer instead of one per item, and a hot key is
combined map-side before it reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import round_half_away
from marketlake.operators.lookup import status_group, with_state_info

REVENUE_TYPE = "decimal(28,2)"


def filter_period(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= purchase_date <= end; no filter when both are None."""
    d = F.col("purchase_date")
    if start is not None:
        fact = fact.filter(d >= F.lit(str(start)).cast("date"))
    if end is not None:
        fact = fact.filter(d <= F.lit(str(end)).cast("date"))
    return fact


def _revenue(c="total_item_value"):
    return F.sum(c).cast(REVENUE_TYPE)


def total_revenue(fact: DataFrame, start=None, end=None) -> DataFrame:
    return filter_period(fact, start, end).agg(_revenue().alias("total_revenue"))


def total_orders(fact: DataFrame, start=None, end=None) -> DataFrame:
    return filter_period(fact, start, end).agg(F.count_distinct("order_id").alias("total_orders"))


def average_ticket(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue per distinct order, not rounded."""
    f = filter_period(fact, start, end)
    return f.agg(F.try_divide(F.sum("total_item_value"), F.count_distinct("order_id"))
                 .cast("double").alias("avg_ticket"))


def items_sold(fact: DataFrame, start=None, end=None) -> DataFrame:
    return filter_period(fact, start, end).agg(F.count(F.lit(1)).alias("items_sold"))


def _order_grain(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").agg(
        F.sum("total_item_value").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").alias("freight"),
    )


def _mean_order_freight(freight_sum, orders_with_freight):
    return round_half_away(freight_sum, orders_with_freight, 2).cast("decimal(18,2)")


def average_freight_per_order(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Mean of per-order freight sums (orders with some freight), to cents."""
    per_order = _order_grain(filter_period(fact, start, end))
    return per_order.agg(_mean_order_freight(F.sum("freight"), F.count("freight"))
                         .alias("avg_shipping_cost_per_order"))


def kpi_summary(fact: DataFrame, start=None, end=None) -> DataFrame:
    """The five headline numbers in one row, from one pass over the fact."""
    per_order = _order_grain(filter_period(fact, start, end))
    totals = per_order.agg(
        F.sum("revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items_sold"),
        F.sum("freight").alias("_freight"),
        F.count("freight").alias("_freight_orders"),
    )
    return totals.select(
        F.col("_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        "total_orders",
        F.try_divide(F.col("_revenue"), F.col("total_orders")).cast("double").alias("avg_ticket"),
        F.col("items_sold").cast("long").alias("items_sold"),
        _mean_order_freight(F.col("_freight"), F.col("_freight_orders")).alias("avg_shipping_cost_per_order"),
    )


def _revenue_per_category(fact: DataFrame, dim_product: DataFrame, category=None) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(F.sum("total_item_value").alias("_revenue"))
    products = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    if category is not None:
        products = products.filter(F.col("category") == category)
    return (per_product.join(products, "product_id", "inner")
            .groupBy("category").agg(_revenue("_revenue").alias("total_revenue")))


def revenue_by_category(fact: DataFrame, dim_product: DataFrame, start=None, end=None,
                        category=None) -> DataFrame:
    """Revenue per English category (null is a group), largest first."""
    out = _revenue_per_category(filter_period(fact, start, end), dim_product, category)
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def top_categories(fact: DataFrame, dim_product: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """The ``k`` categories with most revenue; ties by name, null last."""
    out = _revenue_per_category(filter_period(fact, start, end), dim_product)
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(k)


def _monthly(fact: DataFrame, start, end, measure, name) -> DataFrame:
    f = filter_period(fact, start, end).filter(F.col("purchase_date").isNotNull())
    return (f.groupBy(F.date_format("purchase_date", "yyyy-MM").alias("year_month"))
            .agg(measure.alias(name)).orderBy("year_month"))


def monthly_revenue(fact: DataFrame, start=None, end=None) -> DataFrame:
    return _monthly(fact, start, end, _revenue(), "total_revenue")


def monthly_orders(fact: DataFrame, start=None, end=None) -> DataFrame:
    return _monthly(fact, start, end, F.count_distinct("order_id"), "total_orders")


def monthly_freight(fact: DataFrame, start=None, end=None) -> DataFrame:
    return _monthly(fact, start, end, F.sum("freight_value").cast(REVENUE_TYPE), "total_shipping_cost")


def order_status_share(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct orders per status group and their share of all orders.

    An order has one status, so its group is computed per order first; the
    share window then runs over the few group rows only.
    """
    per_order = filter_period(fact, start, end).select("order_id", "order_status").distinct()
    groups = per_order.groupBy(status_group("order_status").alias("status_group")).agg(
        F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return (groups.withColumn("percentage",
                              round_half_away(F.col("orders") * 100, total, 2, 0).cast("decimal(5,2)"))
            .orderBy(F.col("orders").desc(), F.col("status_group")))


def revenue_by_payment_type(fact: DataFrame, dim_payment: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue per payment-type combination; orders without payment drop out."""
    per_order = filter_period(fact, start, end).groupBy("order_id").agg(F.sum("total_item_value").alias("_revenue"))
    return (per_order.join(dim_payment.select("order_id", "payment_type"), "order_id", "inner")
            .groupBy("payment_type").agg(_revenue("_revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("payment_type").asc_nulls_last()))


def freight_by_state(fact: DataFrame, dim_customer: DataFrame, start=None, end=None, k: int = 15) -> DataFrame:
    """The ``k`` customer states with most freight; all-null freight sorts first."""
    per_customer = (filter_period(fact, start, end).groupBy("customer_id")
                    .agg(F.sum("freight_value").alias("_freight")))
    states = (per_customer.join(dim_customer.select("customer_id", "customer_state"), "customer_id", "inner")
              .groupBy(F.col("customer_state").alias("state_code"))
              .agg(F.sum("_freight").cast(REVENUE_TYPE).alias("shipping_cost")))
    top = states.orderBy(F.col("shipping_cost").desc_nulls_first(), F.col("state_code").asc_nulls_last()).limit(k)
    return (with_state_info(top).select("state_code", "state_name", "shipping_cost")
            .orderBy(F.col("shipping_cost").desc_nulls_first(), F.col("state_code").asc_nulls_last()))


def state_summary(fact: DataFrame, dim_customer: DataFrame, start=None, end=None) -> DataFrame:
    """Per customer state: customers, orders, revenue, mean item value, map point.

    Distinct counts come from grain changes instead of two distinct
    aggregates: an order belongs to one customer, so rolling the fact up to
    (customer, order) and then to customer makes both counts plain sums.
    """
    per_order = (filter_period(fact, start, end).groupBy("customer_id", "order_id")
                 .agg(F.sum("total_item_value").alias("_revenue"), F.count(F.lit(1)).alias("_items")))
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_items").alias("_items"), F.count(F.lit(1)).alias("_orders"))
    states = (per_customer.join(dim_customer.select("customer_id", "customer_state"), "customer_id", "inner")
              .groupBy(F.col("customer_state").alias("state_code"))
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("_orders").alias("orders"),
                   F.sum("_revenue").alias("_revenue"), F.sum("_items").alias("_items")))
    out = states.select(
        "state_code", F.col("customers").cast("long"), F.col("orders").cast("long"),
        F.col("_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        round_half_away("_revenue", "_items", 2).cast("decimal(18,2)").alias("avg_ticket"))
    return (with_state_info(out)
            .select("state_code", "state_name", "customers", "orders", "total_revenue", "avg_ticket",
                    "latitude", "longitude")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("state_code").asc_nulls_last()))
