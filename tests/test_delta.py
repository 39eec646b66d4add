"""Delta tables: exact round trips, replay of checkpoints and commits, and refusals."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from layerloom import catalog
from layerloom.plans import layers
from layerloom.sinks.delta import write_delta
from layerloom.sources.delta import ACTIONS, UnsupportedTable, read_delta
from warehouse_data import data_dir, rows_of


@pytest.fixture
def table(spark, tmp_path):
    """Three versions: two rows, an overwrite, an append."""
    path = str(tmp_path / "delta table")
    rows = lambda *xs: spark.createDataFrame([(x, datetime(2025, 11, x, 8, 0, 0, 250), date(2025, 11, x)) for x in xs],
                                             "x int, at timestamp_ntz, d date")
    assert [write_delta(rows(1, 2), path), write_delta(rows(3), path), write_delta(rows(4, 5), path, "append")] == [0, 1, 2]
    return path


def xs(df):
    return sorted(r.x for r in df.collect())


def log(path, version):
    return f"{path}/_delta_log/{version:020d}.json"


def test_every_version_can_be_read(spark, table):
    assert [xs(read_delta(spark, table, v)) for v in (0, 1, 2, None)] == [[1, 2], [3], [3, 4, 5], [3, 4, 5]]
    first = read_delta(spark, table, 0).where("x = 1").select("x", F.col("at").cast("string").alias("at"), "d").first()
    assert tuple(first) == (1, "2025-11-01 08:00:00.00025", date(2025, 11, 1))
    with pytest.raises(UnsupportedTable):
        read_delta(spark, table, 3)


def test_checkpoint_takes_the_place_of_older_commits(spark, table, tmp_path):
    # Made by hand for the test: a checkpoint of version 1 in two parts, and a log without the commits before it.
    actions = spark.read.schema(ACTIONS).json([log(table, 0), log(table, 1)])
    gone = {r.path for r in actions.selectExpr("remove.path").where("path IS NOT NULL").collect()}
    state = actions.where(F.col("add").isNull() | ~F.col("add.path").isin(*gone))
    copy = tmp_path / "copy"
    (copy / "_delta_log").mkdir(parents=True)
    for folder in (tmp_path / "delta table").glob("data-*"):
        (copy / folder.name).symlink_to(folder)
    for i, part in enumerate(("add IS NULL AND remove IS NULL", "add IS NOT NULL OR remove IS NOT NULL"), 1):
        state.where(part).coalesce(1).write.parquet(f"{tmp_path}/part{i}")
        file, = (tmp_path / f"part{i}").glob("*.parquet")
        (copy / "_delta_log" / f"{1:020d}.checkpoint.{i:010d}.{2:010d}.parquet").write_bytes(file.read_bytes())
    with open(log(table, 2)) as commit:
        (copy / "_delta_log" / f"{2:020d}.json").write_text(commit.read())
    assert xs(read_delta(spark, str(copy))) == [3, 4, 5] and xs(read_delta(spark, str(copy), 1)) == [3]
    with pytest.raises(UnsupportedTable, match="lacks version 0"):
        read_delta(spark, str(copy), 0)


@pytest.mark.parametrize("action", [
    {"protocol": {"minReaderVersion": 3, "minWriterVersion": 7, "readerFeatures": ["deletionVectors"], "writerFeatures": []}},
    {"protocol": {"minReaderVersion": 4, "minWriterVersion": 8}},
    {"add": {"path": "x.parquet", "partitionValues": {}, "deletionVector": {"storageType": "u"}}},
    {"metaData": {"id": "x", "schemaString": '{"type":"struct","fields":[]}', "partitionColumns": [],
                  "configuration": {"delta.columnMapping.mode": "name"}}}])
def test_tables_that_need_more_are_refused(spark, table, action):
    with open(log(table, 3), "w") as commit:
        commit.write(json.dumps(action) + "\n")
    with pytest.raises(UnsupportedTable):
        read_delta(spark, table)


def test_partition_values_come_from_the_log(spark, tmp_path):
    # A made-up table whose data files lack the partition column, as the format has it.
    path, actions = tmp_path / "t", [{"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}}]
    for day, x in (("2025-11-01", 1), (None, 2)):
        spark.createDataFrame([(x,)], "x int").coalesce(1).write.parquet(f"{path}/day={day}")
        file, = (path / f"day={day}").glob("*.parquet")
        actions.append({"add": {"path": f"day={day}/{file.name}", "partitionValues": {"day": day}}})
    fields = [{"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in (("day", "date"), ("x", "integer"))]
    actions.append({"metaData": {"id": "x", "schemaString": json.dumps({"type": "struct", "fields": fields}),
                                 "partitionColumns": ["day"], "configuration": {}}})
    (path / "_delta_log").mkdir()
    with open(log(path, 0), "w") as commit:
        commit.writelines(json.dumps(a) + "\n" for a in actions)
    assert sorted(map(tuple, read_delta(spark, str(path)).collect()), key=str) == [(None, 2), (date(2025, 11, 1), 1)]


def test_failed_writes_leave_the_earlier_version(spark, table):
    # Made-up failure for the test: a task raises part-way through the job.
    bad = spark.range(9).select(F.when(F.col("id") == 5, F.raise_error(F.lit("boom"))).otherwise(1).cast("int").alias("x"))
    with pytest.raises(Exception, match="boom"):
        write_delta(bad, table)
    with pytest.raises(ValueError, match="don't fit"):
        write_delta(spark.range(3), table, "append")
    assert xs(read_delta(spark, table)) == [3, 4, 5]


def test_silver_trips_move_in_and_gold_moves_out(spark, tmp_path):
    wh = catalog._refreshed(spark, data_dir("sf0.001"), "delta")
    silver = wh.silver_trips(spark).read()
    write_delta(silver, f"{tmp_path}/silver")
    other = catalog.new_warehouse(spark, "imported")
    imported = layers.import_delta_silver_trips(spark, other, f"{tmp_path}/silver")
    assert imported.schema == silver.schema and rows_of(imported) == rows_of(silver)
    assert layers.export_gold_as_delta(spark, wh, f"{tmp_path}/gold") == {"dim_location": 0, "fact_trip": 0}
    assert layers.export_gold_as_delta(spark, wh, f"{tmp_path}/gold") == {"dim_location": 1, "fact_trip": 1}
    fact = wh.fact_trip(spark).read()
    exported = read_delta(spark, f"{tmp_path}/gold/fact_trip")
    assert rows_of(exported.select(*[F.col(f.name).cast(f.dataType) for f in fact.schema])) == rows_of(fact)


def test_exported_files_are_compressed_like_layer_tables(spark, tmp_path):
    write_delta(spark.range(3), str(tmp_path))
    files = [f.name for f in tmp_path.glob("data-*/*.parquet")]
    assert files and all(".zstd." in f for f in files)
