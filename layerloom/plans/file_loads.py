"""Loading trip files as they are published, each once.

Bronze keeps the rows of every file in a partition of their own, so a file that
is published again replaces exactly its earlier rows.  Silver follows by trip
date: a trip can stand in several files, so every date that an old or new
version of a file touches is built anew from all of bronze.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from layerloom.config import pin_utc
from layerloom.operators.audit import RunClock, stamp_audit
from layerloom.operators.conform import unify
from layerloom.plans import specs, trips
from layerloom.plans.layers import BUILT_FROM, DATE_PARTITION, Warehouse
from layerloom.sinks.once import hadoop_path
from layerloom.sinks.tables import partition_name
from layerloom.sources.files import read_raw

FILE_PARTITION = "_data_source"


def published_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> dict[str, str]:
    """The files of ``folder``, each with a mark that changes when it is published again.

    A file can be a folder of part files, as Spark writes them.  The mark is a
    digest of all sizes and modification times; contents are not read."""
    path, fs = hadoop_path(spark, folder)
    marks = {}
    for st in fs.listStatus(path):
        if st.getPath().getName().endswith(suffix):
            parts = fs.listStatus(st.getPath()) if st.isDirectory() else [st]
            seen = sorted(f"{p.getPath().getName()} {p.getLen()} {p.getModificationTime()}" for p in parts)
            marks[st.getPath().getName()] = hashlib.sha256("\n".join(seen).encode()).hexdigest()
    return marks


def load_trip_files(spark: SparkSession, wh: Warehouse, folder: str, clock: RunClock | None = None) -> list[str]:
    """Load new and changed files of ``folder`` into bronze, then bring silver up to date.

    Returns the names of the files loaded, in order.  ``_data_source`` is the
    name of a row's file.  Files of several years can differ in the types, number
    and letter case of their columns; bronze has each column once.  A file's rows and the mark that records it are
    published together: a load that fails leaves the earlier version in place,
    raises, and is made good by the next run.  All rows of a file belong to one
    partition, so each task writes those it has read, without a shuffle."""
    pin_utc(spark)
    table, loaded = wh.bronze_trips(spark), []
    for name, mark in sorted(published_files(spark, folder).items()):
        if table.metadata(f"file:{name}") == mark:
            continue
        raw = unify(read_raw(spark, f"{folder}/{name}", "parquet"), specs.RAW_TRIP_TYPES)
        rows, meta = stamp_audit(raw, name, clock), {f"file:{name}": mark}
        if table.partition_by == [FILE_PARTITION]:
            table.replace_partitions(rows, meta, emptied=[partition_name(FILE_PARTITION, name)], mode="evolve",
                                     rebalance=False)
        else:
            table.write(rows, mode="evolve", partition_by=[FILE_PARTITION], meta=meta, rebalance=False)
        loaded.append(name)
    if table.exists():
        update_silver_trips(spark, wh)
    return loaded


def _dates(bronze: DataFrame) -> DataFrame:
    return trips.conform_trips(bronze).select(F.to_date("tpep_pickup_datetime").alias("d"))


def update_silver_trips(spark: SparkSession, wh: Warehouse) -> None:
    """Build anew the silver trips of all dates that bronze files have touched since silver was last built.

    Silver notes the bronze version it was made from, so an update that stopped
    is made good.  Rows of other dates stay as stored."""
    bronze_t, silver_t = wh.bronze_trips(spark), wh.silver_trips(spark)
    now, since, built = bronze_t.version, silver_t.version, silver_t.metadata(BUILT_FROM)
    files = bronze_t.changed_partitions(built, now) if built and bronze_t.has_version(built) else None
    conformed = trips.conform_trips(bronze_t.read(now))
    if files is None:
        silver_t.write(trips.stored_silver_trips(conformed), mode="enforce", partition_by=DATE_PARTITION,
                       meta={BUILT_FROM: now}, rebalance=False)
    elif files:
        # As many dates as silver has folders, and perhaps some without valid trips.
        touched = _dates(bronze_t.read(built, files)).union(_dates(bronze_t.read(now, files)))
        dates = [r.d for r in touched.filter("d IS NOT NULL").distinct().collect()]
        of_dates = conformed.filter(F.to_date("tpep_pickup_datetime").isin(dates))
        silver_t.replace_partitions(trips.stored_silver_trips(of_dates), {BUILT_FROM: now},
                                    emptied=[f"trip_date={d}" for d in dates], since=since, rebalance=False)
