"""Monthly trip files: new, republished, broken and repeated ones."""

import os

import pytest
from pyspark.sql import functions as F

from layerloom import catalog
from layerloom.operators.audit import strip_audit
from layerloom.plans.file_loads import load_trip_files
from layerloom.plans.inputs import RawInputs
from warehouse_data import data_dir, rows_of

SF = "sf0.001"


@pytest.fixture(scope="module")
def raw(spark):
    rows = RawInputs(data_dir(SF)).trips(spark).cache()
    yield rows
    rows.unpersist()


@pytest.fixture
def published(tmp_path):
    """Publishes rows as one file; made for the test."""
    def publish(rows, name):
        parts = tmp_path / f"parts-{len(list(tmp_path.iterdir()))}"
        rows.coalesce(1).write.parquet(str(parts))
        (tmp_path / "in").mkdir(exist_ok=True)
        file, = parts.glob("*.parquet")
        os.replace(file, tmp_path / "in" / name)
        return str(tmp_path / "in")
    return publish


def silver_of(spark, wh):
    return rows_of(strip_audit(wh.silver_trips(spark).read()))


def expected(spark, raw):
    return rows_of(strip_audit(catalog.trips.silver_trips(raw)))


def test_files_load_once_in_any_order_and_replace_their_earlier_version(spark, raw, published):
    wh = catalog.new_warehouse(spark, "files")
    # Cut by vendor, so that the files share all dates; some trips stand in both.
    one, other = raw.where("VendorID = 1"), raw.where("VendorID <> 1 OR VendorID IS NULL OR fare_amount > 40")
    late = one.withColumn("tpep_dropoff_datetime", F.expr("tpep_dropoff_datetime + INTERVAL 1 MINUTE"))
    folder = published(late, "b=1.parquet")
    assert load_trip_files(spark, wh, folder) == ["b=1.parquet"]
    assert silver_of(spark, wh) == expected(spark, late)
    published(other, "a.parquet")
    published(one, "b=1.parquet")
    assert load_trip_files(spark, wh, folder) == ["a.parquet", "b=1.parquet"]
    assert silver_of(spark, wh) == expected(spark, raw)
    assert wh.bronze_trips(spark).read().count() == one.count() + other.count()
    versions = wh.bronze_trips(spark).version, wh.silver_trips(spark).version
    assert load_trip_files(spark, wh, folder) == []
    assert versions == (wh.bronze_trips(spark).version, wh.silver_trips(spark).version)
    published(one.limit(0), "b=1.parquet")
    load_trip_files(spark, wh, folder)
    assert silver_of(spark, wh) == expected(spark, other)


def test_a_broken_file_leaves_its_earlier_version(spark, raw, published, tmp_path):
    wh = catalog.new_warehouse(spark, "files")
    folder = published(raw, "a.parquet")
    load_trip_files(spark, wh, folder)
    before = silver_of(spark, wh)
    # Made-up damage for the test: not a Parquet file.
    (tmp_path / "in" / "a.parquet").write_text("broken")
    with pytest.raises(Exception):
        load_trip_files(spark, wh, folder)
    assert silver_of(spark, wh) == before and wh.bronze_trips(spark).read().count() == raw.count()
    published(raw.where("payment_type = 1").withColumn("new_fee", F.lit(1.0)), "a.parquet")
    assert load_trip_files(spark, wh, folder) == ["a.parquet"]
    assert silver_of(spark, wh) == expected(spark, raw.where("payment_type = 1"))
    assert "new_fee" in wh.bronze_trips(spark).read().columns


def test_a_file_of_several_parts_is_loaded_by_several_tasks(spark, raw, tmp_path):
    wh = catalog.new_warehouse(spark, "files")
    raw.repartition(4).write.parquet(str(tmp_path / "a.parquet"))
    load_trip_files(spark, wh, str(tmp_path))
    assert len(wh.bronze_trips(spark).read().inputFiles()) > 1
    assert silver_of(spark, wh) == expected(spark, raw)
