"""Streams whose files arrive in another order than the export's."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake import from_raw
from marketlake.sources.raw import raw_path
from marketlake.streaming import orders as order_stream
from marketlake.streaming import revenue as revenue_stream

PARTS = 4


def cut_backwards(spark, base, table):
    """The raw table as files named in export order whose time stamps run backwards."""
    folder = tempfile.mkdtemp(prefix="stream-")
    rows = spark.read.parquet(raw_path(base, table)).withColumn("_at", F.col("_metadata.row_index")).toPandas()
    rows = rows.sort_values("_at").drop(columns="_at")
    size = -(-len(rows) // PARTS)
    for i in range(PARTS):
        path = f"{folder}/part-{i}.parquet"
        rows[i * size:(i + 1) * size].to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 - 1000 * i,) * 2)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_orders_from_files_in_any_order(spark, base):
    work = tempfile.mkdtemp(prefix="orders-")
    customers = from_raw.clean_customers(spark, base)
    order_stream.stream_clean_orders(spark, cut_backwards(spark, base, "orders"), customers, f"{work}/orders", f"{work}/checkpoint").awaitTermination()
    assert len([d for d in os.listdir(f"{work}/orders") if d.startswith("batch_id=")]) == PARTS
    assert _rows(order_stream.read_clean_orders(spark, f"{work}/orders")) == _rows(from_raw.clean_orders(spark, base))


def test_revenue_from_files_in_any_order(spark, base):
    work = tempfile.mkdtemp(prefix="revenue-")
    parents = from_raw.clean(spark, base)
    revenue_stream.stream_monthly_revenue(spark, cut_backwards(spark, base, "order_items"), parents["orders"], parents["products"], parents["sellers"],
                                          f"{work}/revenue", f"{work}/checkpoint").awaitTermination()
    assert _rows(revenue_stream.current_monthly_revenue(spark, f"{work}/revenue")) == _rows(from_raw.monthly_revenue(spark, base))


def test_batches_do_not_multiply_with_the_files(spark, data_dir, monkeypatch):
    """Each batch is joined with whole tables, so one batch per file would take time that grows with the square of the export."""
    base = tempfile.mkdtemp(prefix="many-files-")
    for table in ("orders", "order_items", "customers", "products", "sellers"):
        spark.read.parquet(raw_path(f"{data_dir}/sf0.001", table)).repartition(3).write.parquet(raw_path(base, table))
    batches = []
    for module, name in ((order_stream, "merge_orders_batch"), (revenue_stream, "merge_items_batch")):
        monkeypatch.setattr(module, name, lambda *a, merge=getattr(module, name): batches.append(a[-1]) or merge(*a))
    assert _rows(from_raw.stream_clean_orders(spark, base)) == _rows(from_raw.clean_orders(spark, base))
    assert _rows(from_raw.stream_monthly_revenue(spark, base)) == _rows(from_raw.monthly_revenue(spark, base))
    assert batches == [0, 0]


def test_an_earlier_row_replaces_a_later_one(spark):
    """Two made-up copies of one order: the later one arrives first."""
    work = tempfile.mkdtemp(prefix="copies-")
    customers = spark.createDataFrame([("c",)], "customer_id string")
    columns = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
               "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, noise_flag string, "
               "_export_order struct<file: string, row: bigint>")

    def copy(status, row):
        return spark.createDataFrame([("o", "c", status, "2017-01-01 00:00:00", None, None, None, None, None, ("a", row))], columns)

    order_stream.merge_orders_batch(spark, copy("canceled", 7), customers, f"{work}/orders", 0)
    order_stream.merge_orders_batch(spark, copy("delivered", 2), customers, f"{work}/orders", 1)
    assert [r.order_status for r in order_stream.read_clean_orders(spark, f"{work}/orders").collect()] == ["delivered"]


def test_tables_without_positions_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="old-")
    spark.range(1).write.parquet(f"{folder}/batch_id=0")
    with pytest.raises(ValueError):
        order_stream.check_stored(spark, folder)
