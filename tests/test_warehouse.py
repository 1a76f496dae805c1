"""Writing, exporting, reloading and publishing the clean tables; incremental jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from marketlake import from_raw, schemas
from marketlake.plans import integrity, warehouse
from marketlake.streaming import orders as order_stream


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def written(spark, base):
    out = tempfile.mkdtemp(prefix="clean-")
    counts = {r.table_name: r.rows for r in warehouse.clean_all(spark, base, out).collect()}
    return out, counts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_all_writes_the_clean_tables(spark, base, written):
    out, counts = written
    assert set(counts) == set(schemas.TABLE_ORDER)
    stored = warehouse.read_clean_tables(spark, out)
    for table in ("customers", "orders", "categories"):
        assert stored[table].count() == counts[table]
    assert _rows(stored["orders"]) == _rows(from_raw.clean_orders(spark, base))


def test_csv_round_trip(spark, written):
    out, _ = written
    clean = warehouse.read_clean_tables(spark, out)
    export = tempfile.mkdtemp(prefix="export-")
    counts = {r.table_name: r.rows_written for r in warehouse.export_clean_csv(spark, clean, export).collect()}
    typed = warehouse.load_typed_csv(spark, export)
    for table in schemas.TABLE_ORDER:
        assert counts[table] == clean[table].count()
        assert _rows(typed[table]) == _rows(clean[table])
    header = open([os.path.join(export, "products", f) for f in os.listdir(os.path.join(export, "products"))
                   if f.endswith(".csv")][0]).readline()
    assert header.startswith("product_id,product_category_name,product_name_length")


def test_compressed_csv_round_trip(spark, written):
    clean = warehouse.read_clean_tables(spark, written[0])
    export = tempfile.mkdtemp(prefix="export-")
    warehouse.export_clean_csv(spark, clean, export, "gzip")
    assert all(f.endswith(".csv.gz") for f in os.listdir(f"{export}/orders") if f.startswith("part-"))
    typed = warehouse.load_typed_csv(spark, export)
    for table in schemas.TABLE_ORDER:
        assert _rows(typed[table]) == _rows(clean[table])


def test_csv_keeps_padding_quotes_and_line_breaks(spark, written):
    clean = dict(warehouse.read_clean_tables(spark, written[0]))
    # Made-up person ids, a column that keeps its raw text.
    odd = [("c1", ' u1 ', 1, "A, B", "SP"), ("c2", 'say "hi"', None, None, None), ("c3", "two\r\nlines\t", 2, "C", "RJ")]
    clean["customers"] = spark.createDataFrame(odd, schemas.CLEAN_SCHEMAS["customers"])
    export = tempfile.mkdtemp(prefix="export-")
    warehouse.export_clean_csv(spark, clean, export)
    assert _rows(warehouse.load_typed_csv(spark, export)["customers"]) == _rows(clean["customers"])


def test_ingest_reports_each_table(spark, base):
    from marketlake.sources.raw import ingest_raw_catalog
    folder = tempfile.mkdtemp(prefix="raw-")
    for table in schemas.TABLE_ORDER:
        name = schemas.raw_name(table)
        df = spark.read.parquet(f"{base}/{name}.parquet").limit(20)
        if table == "payments":
            df = df.withColumn("payment_value", F.lit(1.5))
        if table != "sellers":
            df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    damaged = f"{folder}/{schemas.raw_name('orders')}.parquet"
    part = [f for f in os.listdir(damaged) if f.startswith("part")][0]
    with open(f"{damaged}/{part}", "wb") as f:
        f.write(b"not a table")  # a file damaged for the test
    found = {r.table_name: r for r in ingest_raw_catalog(spark, folder).collect()}
    assert {t for t, r in found.items() if not r.loaded} == {"payments", "sellers", "orders"}
    assert all(r.error and r.rows is None for r in found.values() if not r.loaded)
    assert all(r.rows is not None and r.error is None for r in found.values() if r.loaded)


def test_unreadable_history_stops_the_merge(spark, base):
    from marketlake.sources.raw import raw_path, read_raw_table
    target = tempfile.mkdtemp(prefix="orders-")
    os.makedirs(f"{target}/batch_id=0")
    with open(f"{target}/batch_id=0/part-0.parquet", "wb") as f:
        f.write(b"not a table")  # a file damaged for the test
    raw = read_raw_table(spark, raw_path(base, "orders"), "orders")
    with pytest.raises(Exception):
        order_stream.merge_orders_batch(spark, raw, from_raw.clean_customers(spark, base), target, 1)
    assert not os.path.exists(f"{target}/batch_id=1")


def test_publish_sets_offenders_aside(spark, written):
    clean = warehouse.read_clean_tables(spark, written[0])
    published = tempfile.mkdtemp(prefix="published-")
    report = {r.object_name: r for r in warehouse.publish_warehouse(spark, clean, published).collect()}
    stored = warehouse.read_published(spark, published)
    for table in schemas.TABLE_ORDER:
        assert report[table].rows_published == stored[table].count()
        assert report[table].rows_published + report[table].rows_quarantined == clean[table].count()
    assert integrity.violations_per_table(stored).where("violations > 0").count() == 0
    assert report["products"].rows_changed > 0
    folder = warehouse.published_version(spark, published)
    aside = spark.read.parquet(f"{folder}/quarantine/categories")
    assert {tuple(r.broken_rules) for r in aside.collect()} == {("not_null:product_category_name_english",)}
    assert spark.table("analytics.fact_order_items").count() == report["fact_order_items"].rows_published


def test_rows_are_judged_without_shuffling_them(spark, written):
    clean = warehouse.read_clean_tables(spark, written[0])
    (first, _), (second, customer) = [(r.order_id, r.customer_id) for r in clean["orders"].orderBy("order_id").limit(2).collect()]
    offending = {}
    for rule, column, value in (("primary_key", "order_id", first), ("foreign_key:customer_id", "customer_id", customer)):
        path = f"{tempfile.mkdtemp(prefix='offending-')}/{column}"
        spark.createDataFrame([(value,)], f"{column} string").write.parquet(path)
        offending[rule, (column,)] = spark.read.parquet(path)
    judged = warehouse.broken_rules(clean["orders"], "orders", offending)
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    found = {r.order_id: r.broken_rules for r in judged.collect()}
    assert "primary_key" in found[first] and "foreign_key:customer_id" in found[second] and "primary_key" not in found[second]
    assert len(found) == clean["orders"].count()


def test_refresh_parses_the_export_once(spark, written, monkeypatch):
    clean = warehouse.read_clean_tables(spark, written[0])
    export, published = tempfile.mkdtemp(prefix="export-"), tempfile.mkdtemp(prefix="published-")
    warehouse.export_clean_csv(spark, clean, export)
    checked = {}
    check = integrity.violations_per_table
    monkeypatch.setattr(integrity, "violations_per_table", lambda tables: checked.update(tables) or check(tables))
    report = warehouse.refresh_clean_tables(spark, export, published).collect()
    assert {r.table_name: r.rows for r in report} == written[1]
    assert all("parquet" in df._jdf.queryExecution().optimizedPlan().toString() for df in checked.values())
    assert any(r.violations for r in report) and not os.listdir(published)  # a rejected version leaves nothing


def test_refresh_publishes_all_or_nothing(spark, written):
    out, _ = written
    clean = warehouse.read_clean_tables(spark, out)
    export = tempfile.mkdtemp(prefix="export-")
    published = tempfile.mkdtemp(prefix="published-")
    warehouse.export_clean_csv(spark, clean, export)
    report = {r.table_name: r.violations for r in warehouse.refresh_clean_tables(spark, export, published).collect()}
    assert set(report) == set(schemas.TABLE_ORDER)
    if any(report.values()):
        assert warehouse.published_version(spark, published) is None
    # Repair the tables so that every rule holds, then publish.
    fixed = dict(clean)
    fixed["payments"] = clean["payments"].filter(F.col("payment_sequential").isNotNull())
    fixed["order_items"] = clean["order_items"].filter(F.col("order_item_id").isNotNull())
    known = fixed["categories"].select("product_category_name")
    fixed["products"] = clean["products"].join(known, "product_category_name", "left_semi").select(
        *clean["products"].columns)
    fixed["order_items"] = fixed["order_items"].join(fixed["products"].select("product_id"), "product_id",
                                                     "left_semi").select(*clean["order_items"].columns)
    fixed["categories"] = clean["categories"].filter(F.col("product_category_name_english").isNotNull())
    fixed["products"] = fixed["products"].join(fixed["categories"].select("product_category_name"),
                                               "product_category_name", "left_semi").select(*clean["products"].columns)
    fixed["order_items"] = fixed["order_items"].join(fixed["products"].select("product_id"), "product_id",
                                                     "left_semi").select(*clean["order_items"].columns)
    export2 = tempfile.mkdtemp(prefix="export-")
    warehouse.export_clean_csv(spark, fixed, export2)
    report2 = warehouse.refresh_clean_tables(spark, export2, published).collect()
    assert all(r.violations == 0 for r in report2)
    stored = warehouse.read_published(spark, published)
    assert stored["payments"].count() == fixed["payments"].count()


def test_audit_adds_up(spark, base):
    rows = {(r.table_name, r.measure): r.rows for r in from_raw.cleaning_audit(spark, base).collect()}
    for table in schemas.TABLE_ORDER:
        assert rows[(table, "rows_in")] >= rows[(table, "rows_out")]
    assert rows[("orders", "orphans_customer_id")] >= 0
    assert {m for t, m in rows if t == "order_items"} == {
        "rows_in", "rows_out", "orphans_order_id", "orphans_product_id", "orphans_seller_id"}


def test_audit_counts_every_orphan(spark, base):
    clean, norm = bf.clean_all(base), bf.norm
    ids = {t: set(clean[t][c]) for t, c in (("customers", "customer_id"), ("orders", "order_id"), ("products", "product_id"), ("sellers", "seller_id"))}
    checks = {"orders": (("order_id",), (("customer_id", "customers"),)), "payments": (("order_id",), (("order_id", "orders"),)),
              "reviews": (("order_id", "review_id"), (("order_id", "orders"),)),
              "order_items": (("order_id", "product_id"), (("order_id", "orders"), ("product_id", "products"), ("seller_id", "sellers")))}
    wanted = {}
    for table, (required, parents) in checks.items():
        rows = bf.drop_empty(bf.read(base, table)).drop(columns="_pos").drop_duplicates()
        wanted |= {(table, f"orphans_{c}"): 0 for c, _ in parents}
        for row in rows.to_dict("records"):
            if all(norm(row[c]) is not None for c in required):
                missing = [c for c, parent in parents if norm(row[c]) not in ids[parent]]
                if missing:
                    wanted[table, f"orphans_{missing[0]}"] += 1
    got = {(r.table_name, r.measure): r.rows for r in from_raw.cleaning_audit(spark, base).collect()}
    assert {k: n for k, n in got.items() if k[1].startswith("orphans")} == wanted
    assert wanted["order_items", "orphans_seller_id"] > 0
    for table in schemas.TABLE_ORDER:
        assert (got[table, "rows_in"], got[table, "rows_out"]) == (len(bf.read(base, table)), len(clean[table]))


def test_checks_leave_only_their_result(spark, base, written):
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared))
    found = {name: _rows(getattr(from_raw, name)(spark, base)) for name in ("check_not_null", "check_primary_keys", "check_foreign_keys", "integrity_report")}
    assert {d.split("-")[0] for d in set(os.listdir(shared)) - before} == {"check"}
    assert found == {name: _rows(getattr(from_raw, name)(spark, base, stored=written[0])) for name in found}
    assert os.path.isdir(written[0])


def test_star_schema_views(spark, base):
    objects = {r.object_name: r.rows for r in from_raw.build_star_schema(spark, base).collect()}
    assert len(objects) == 8
    assert spark.sql("SELECT count(*) AS n FROM fact_order_items").first().n == objects["fact_order_items"]


def test_order_stream_restarts_without_loss(spark, base):
    work = tempfile.mkdtemp(prefix="stream-")
    customers = from_raw.clean_customers(spark, base)
    raw = spark.read.parquet(f"{base}/raw_orders.parquet")
    n = raw.count()
    # Two export batches as two files, streamed one after the other with a restart in between.
    with_pos = raw.withColumn("_pos", F.col("_metadata.row_index"))
    with_pos.filter(F.col("_pos") < n // 2).drop("_pos").coalesce(1).write.parquet(f"{work}/src/part-0")
    q = order_stream.stream_clean_orders(spark, f"{work}/src/*", customers, f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    with_pos.filter(F.col("_pos") >= n // 2).drop("_pos").coalesce(1).write.parquet(f"{work}/src/part-1")
    q = order_stream.stream_clean_orders(spark, f"{work}/src/*", customers, f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    got = _rows(order_stream.read_clean_orders(spark, f"{work}/out"))
    assert got == _rows(from_raw.clean_orders(spark, base))


def test_order_batches_replay_changes_nothing(spark, base):
    from marketlake.sources.raw import raw_path, read_raw_table
    work = tempfile.mkdtemp(prefix="upsert-")
    customers = from_raw.clean_customers(spark, base)
    raw = read_raw_table(spark, raw_path(base, "orders"), "orders")
    cut = raw.count() // 3
    row = F.col(f"{schemas.ORDER_COLUMN}.row")
    batches = [raw.filter(row < cut), raw.filter((row >= cut) & (row < 2 * cut)), raw.filter(row >= 2 * cut)]
    for i, batch in enumerate(batches):
        order_stream.merge_orders_batch(spark, batch, customers, f"{work}/orders", i)
    before = _rows(order_stream.read_clean_orders(spark, f"{work}/orders"))
    order_stream.merge_orders_batch(spark, batches[1], customers, f"{work}/orders", 1)
    after = _rows(order_stream.read_clean_orders(spark, f"{work}/orders"))
    assert before == after == _rows(from_raw.clean_orders(spark, base))
