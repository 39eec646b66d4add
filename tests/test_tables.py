"""Layer table sinks: replacement, schema evolution and enforcement, and
safety when a write fails."""

import pytest
from pyspark.sql import functions as F

from layerloom.sources.files import scan_json
from layerloom.sinks.tables import ConcurrentWrite, LayerTable, SchemaMismatch


@pytest.fixture
def table(spark, tmp_path):
    return LayerTable(spark, str(tmp_path / "t"))


def test_overwrite_replaces_rows(spark, table):
    table.write(spark.createDataFrame([(1, "a")], "x int, y string"))
    table.write(spark.createDataFrame([(2, "b"), (3, "c")], "x int, y string"))
    assert sorted(r.x for r in table.read().collect()) == [2, 3]


def test_evolve_appends_new_columns_and_nulls_missing(spark, table):
    table.write(spark.createDataFrame([(1, "b")], "a int, b string"), mode="evolve")
    table.write(spark.createDataFrame([(2, "c")], "a int, c string"), mode="evolve")
    df = table.read()
    assert df.columns == ["a", "b", "c"]
    assert [tuple(r) for r in df.collect()] == [(2, None, "c")]


def test_enforce_refuses_extra_column_and_type_change(spark, table):
    table.write(spark.createDataFrame([(1, 1.5)], "a int, b double"))
    with pytest.raises(SchemaMismatch):
        table.write(spark.createDataFrame([(1, 1.5, "x")], "a int, b double, c string"))
    with pytest.raises(SchemaMismatch):
        table.write(spark.createDataFrame([(1, "1.5")], "a int, b string"))
    assert [tuple(r) for r in table.read().collect()] == [(1, 1.5)]
    table.write(spark.createDataFrame([(7,)], "a int"))
    assert [tuple(r) for r in table.read().collect()] == [(7, None)]


def test_failed_write_leaves_old_rows(spark, table):
    table.write(spark.range(10).withColumnRenamed("id", "x"))
    # Made-up failure for the test: a task raises part-way through the job.
    bad = spark.range(1000).withColumnRenamed("id", "x").withColumn(
        "x", F.when(F.col("x") == 500, F.raise_error(F.lit("boom"))).otherwise(F.col("x")))
    with pytest.raises(Exception):
        table.write(bad)
    assert table.read().count() == 10


def test_partition_replacement_touches_only_given_dates(spark, table):
    rows = [(1, "2025-11-01"), (2, "2025-11-02")]
    df = spark.createDataFrame(rows, "x int, d string").withColumn("d", F.col("d").cast("date"))
    table.write(df, partition_by=["d"])
    new = spark.createDataFrame([(9, "2025-11-02")], "x int, d string").withColumn("d", F.col("d").cast("date"))
    table.replace_partitions(new)
    got = sorted((r.x, str(r.d)) for r in table.read().collect())
    assert got == [(1, "2025-11-01"), (9, "2025-11-02")]
    assert table.read().columns == ["x", "d"]


def test_empty_write_keeps_schema(spark, table):
    table.write(spark.createDataFrame([], "a int, b string"))
    assert table.read().count() == 0 and table.read().columns == ["a", "b"]


def test_failed_partition_replacement_leaves_old_rows(spark, table):
    dated = lambda rows: spark.createDataFrame(rows, "x int, d string").withColumn("d", F.col("d").cast("date"))
    table.write(dated([(1, "2025-11-01"), (2, "2025-11-02")]), partition_by=["d"])
    # Made-up failure for the test: the job stops after its files are written, before the log names them.
    publish, table._publish = table._publish, lambda entry, version: 1 / 0
    with pytest.raises(ZeroDivisionError):
        table.replace_partitions(dated([(9, "2025-11-02")]))
    table._publish = publish
    assert sorted(r.x for r in table.read().collect()) == [1, 2]
    table.replace_partitions(dated([]), emptied=["d=2025-11-01"])
    assert [r.x for r in table.read().collect()] == [2]
    table.replace_partitions(dated([]), emptied=["d=2025-11-02"])
    assert table.read().count() == 0 and table.read().columns == ["x", "d"]


def test_csv_with_quotes_and_line_breaks(spark, tmp_path):
    import csv

    from layerloom.sources.files import scan_csv
    names = ['Say "Airport"', "two\nlines", "a, b", " spaced ", "plain"]
    with open(tmp_path / "zones.csv", "w", newline="") as f:
        csv.writer(f).writerows([("id", "name"), *enumerate(names)])
    assert [r.name for r in scan_csv(spark, str(tmp_path / "zones.csv")).orderBy("id").collect()] == names


def test_large_csv_is_shared_between_tasks(spark, tmp_path):
    from layerloom.plans.layers import RawSource, Warehouse, load_bronze_trips
    from layerloom.sources.files import scan_csv
    path = str(tmp_path / "trips.csv")
    with open(path, "w") as f:
        f.write("id,name\n" + "".join(f'{i},"the ""{i}"", one"\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, shared = scan_csv(spark, path), scan_csv(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, shared.collect()))
        wh = Warehouse(f"{tmp_path}/wh")
        load_bronze_trips(spark, RawSource(path, "csv", "trips", line_breaks=False), wh)
        assert wh.bronze_trips(spark).read().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_lines_keep_the_text_of_lines_that_do_not_parse(spark, tmp_path):
    # Made-up lines for the test.
    (tmp_path / "feed.jsonl").write_text('{"a": 1, "b": "x"}\n{"a": 2\n{"b": "y"}\nplain text\n')
    rows = scan_json(spark, str(tmp_path / "feed.jsonl")).collect()
    assert sorted((r.a or 0, r.b or "", r._corrupt_record or "") for r in rows) == [
        (0, "", "plain text"), (0, "", '{"a": 2'), (0, "y", ""), (1, "x", "")]


def dated(spark, *rows):
    return spark.createDataFrame(list(rows), "x int, d string").withColumn("d", F.col("d").cast("date"))


def test_overlapping_replacements_lose_no_update(spark, table):
    table.write(dated(spark, (1, "2025-11-01"), (2, "2025-11-02")), partition_by=["d"])
    other, since = LayerTable(spark, table.path), table.version
    # Both writers start from the same version; the second one to finish finds a newer table.
    table.replace_partitions(dated(spark, (8, "2025-11-01")), {"first": 1}, since=since)
    other.replace_partitions(dated(spark, (9, "2025-11-02")), {"second": 2}, since=since)
    assert sorted(r.x for r in table.read().collect()) == [8, 9]
    assert (table.metadata("first"), table.metadata("second")) == (1, 2)
    with pytest.raises(ConcurrentWrite):
        other.replace_partitions(dated(spark, (7, "2025-11-01")), since=since)
    with pytest.raises(ConcurrentWrite):
        other.write(dated(spark, (7, "2025-11-01")), partition_by=["d"], since=since)
    assert sorted(r.x for r in table.read().collect()) == [8, 9]


def test_a_version_is_published_once(spark, table):
    table.write(dated(spark, (1, "2025-11-01")), partition_by=["d"])
    before = table.current()
    assert not table._publish({**before, "parts": []}, table.version)
    assert table.current() == before and table.version == 1


def test_older_versions_and_what_changed_since(spark, table):
    table.write(dated(spark, (1, "2025-11-01"), (2, "2025-11-02"), (3, "2025-11-03")), partition_by=["d"])
    table.replace_partitions(dated(spark, (9, "2025-11-02")), emptied=["d=2025-11-03"])
    assert table.changed_partitions(1, 2) == ["d=2025-11-02", "d=2025-11-03"]
    assert sorted(r.x for r in table.read(1).collect()) == [1, 2, 3]
    assert [r.x for r in table.read(partitions=["d=2025-11-02", "d=2025-11-09"]).collect()] == [9]
    table.write(dated(spark, (5, "2025-11-01")), partition_by=["d"])
    assert table.changed_partitions(2, 3) is None and table.changed_partitions(3, 3) == []
