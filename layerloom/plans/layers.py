"""Layer builds and refresh jobs: the steps that read and write tables.

A :class:`Warehouse` names the six layer tables under one root folder.  Each
build reads its input table, transforms lazily (``layerloom.plans.trips``)
and writes its output through a :class:`~layerloom.sinks.LayerTable`, which
replaces the table only after Spark has committed every file.  Refresh jobs
run the builds in order and stop at the first failure; no error is
swallowed, so a later layer is never rebuilt from a stale one.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from layerloom.config import ensure_checkpoint_dir, pin_utc
from layerloom.operators.audit import RunClock, stamp_audit
from layerloom.operators.key_maps import split_by_keys
from layerloom.plans import specs, trips
from layerloom.sinks.once import create_once, hadoop_path
from layerloom.sinks.tables import ConcurrentWrite, LayerTable
from layerloom.sources.files import read_raw

# Trip tables are split into one folder per trip date.
DATE_PARTITION = ("trip_date",)
# Under this name a fact version notes the silver and dimension versions that it was made from.
BUILT_FROM = "built_from"


@dataclass(frozen=True)
class RawSource:
    """A raw input file: path, format name and audit label, and whether fields of a CSV file may hold line breaks."""

    path: str
    fmt: str
    label: str
    line_breaks: bool = True


@dataclass(frozen=True)
class Warehouse:
    """Layer tables under ``root``: bronze, silver and gold for trips and zones."""

    root: str

    def table(self, spark: SparkSession, name: str) -> LayerTable:
        return LayerTable(spark, f"{self.root.rstrip('/')}/{name}")

    def bronze_trips(self, spark): return self.table(spark, "bronze/trips")
    def bronze_locations(self, spark): return self.table(spark, "bronze/locations")
    def silver_trips(self, spark): return self.table(spark, "silver/trips")
    def silver_locations(self, spark): return self.table(spark, "silver/locations")
    def dim_location(self, spark): return self.table(spark, "gold/dim_location")
    def fact_trip(self, spark): return self.table(spark, "gold/fact_trip")

    def tables(self, spark) -> dict[str, LayerTable]:
        return {name: getattr(self, name)(spark) for name in (
            "bronze_trips", "bronze_locations", "silver_trips", "silver_locations", "dim_location", "fact_trip")}


# ------------------------------------------------------------------ bronze
def load_bronze(spark: SparkSession, source: RawSource, table: LayerTable,
                clock: RunClock | None = None) -> None:
    """Raw rows unchanged plus audit columns; the table's schema evolves
    (new source columns are appended, missing ones stored as NULL)."""
    pin_utc(spark)
    raw = read_raw(spark, source.path, source.fmt, line_breaks=source.line_breaks)
    table.write(stamp_audit(raw, source.label, clock), mode="evolve")


def load_bronze_trips(spark, source: RawSource, wh: Warehouse, clock=None) -> None:
    load_bronze(spark, source, wh.bronze_trips(spark), clock)


def load_bronze_locations(spark, source: RawSource, wh: Warehouse, clock=None) -> None:
    load_bronze(spark, source, wh.bronze_locations(spark), clock)


# ------------------------------------------------------------------ silver
def build_silver_trips(spark: SparkSession, wh: Warehouse) -> None:
    pin_utc(spark)
    silver = trips.stored_silver_trips(trips.conform_trips(wh.bronze_trips(spark).read()))
    wh.silver_trips(spark).write(silver, mode="enforce", partition_by=DATE_PARTITION, rebalance=False)


def build_silver_locations(spark: SparkSession, wh: Warehouse, fill_unknown: bool = False) -> None:
    pin_utc(spark)
    zones = trips.silver_locations(wh.bronze_locations(spark).read(), fill_unknown=fill_unknown)
    wh.silver_locations(spark).write(zones, mode="enforce")


# -------------------------------------------------------------------- gold
def build_dim_location(spark: SparkSession, wh: Warehouse) -> None:
    dim = trips.dim_location(wh.silver_locations(spark).read())
    wh.dim_location(spark).write(dim, mode="enforce")


def _fact_inputs(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """The newest versions of the tables that the fact is made from."""
    return {"silver_trips": wh.silver_trips(spark).version, "dim_location": wh.dim_location(spark).version}


def build_fact_trip(spark: SparkSession, wh: Warehouse) -> None:
    """The fact from the stored silver trips.  Silver is split by trip date
    and the dimension lookups are broadcast (map-side), so fact rows leave
    each scan task still grouped by date and are written without a shuffle."""
    pin_utc(spark)
    inputs = _fact_inputs(spark, wh)
    fact = trips.fact_trip(wh.silver_trips(spark).read(inputs["silver_trips"]),
                           wh.dim_location(spark).read(inputs["dim_location"]))
    wh.fact_trip(spark).write(fact, mode="enforce", partition_by=DATE_PARTITION, rebalance=False,
                              meta={BUILT_FROM: inputs})


def update_fact_trip(spark: SparkSession, wh: Warehouse) -> None:
    """Bring the stored fact up to date with the silver trips and the dimension.

    The fact knows which versions of both it was made from, so what changed
    since then is found by comparing these with the newest ones, however many
    writes lie between and whether or not an earlier update was stopped.  Only
    trips that differ, or whose zone got or lost its key, are made anew, and
    only their trip dates are written.  Without such a version, or if the whole
    silver table was replaced, the fact is rebuilt."""
    pin_utc(spark)
    ensure_checkpoint_dir(spark)
    silver_t, dim_t, fact_t = wh.silver_trips(spark), wh.dim_location(spark), wh.fact_trip(spark)
    since, now, built = fact_t.version, _fact_inputs(spark, wh), fact_t.metadata(BUILT_FROM)
    known = built and silver_t.has_version(built["silver_trips"]) and dim_t.has_version(built["dim_location"])
    written = silver_t.changed_partitions(built["silver_trips"], now["silver_trips"]) if known else None
    if written is None:
        return build_fact_trip(spark, wh)
    silver, dim = silver_t.read(now["silver_trips"]), dim_t.read(now["dim_location"])
    changed = trips.changed_trips(silver_t.read(built["silver_trips"], written),
                                  silver_t.read(now["silver_trips"], written))
    if built["dim_location"] != now["dim_location"]:
        changed = changed.union(trips.trips_of_changed_locations(silver, dim_t.read(built["dim_location"]), dim))
    changed = changed.checkpoint()
    # One date for each folder to rewrite, as many as the table's log lists at most.
    dates = [f"trip_date={r.d}" for r in changed.select(F.to_date("tpep_pickup_datetime").alias("d")).distinct().collect()]
    if dates:
        rows = trips.updated_fact(fact_t.read(since, dates), silver_t.read(now["silver_trips"], dates), dim, changed)
        fact_t.replace_partitions(rows, {BUILT_FROM: now}, emptied=dates, since=since, rebalance=False)
    elif built != now:
        fact_t.set_metadata({BUILT_FROM: now})


# ----------------------------------------------------------------- refresh
Step = Callable[[str], None]


def _run(steps: list[tuple[str, Callable[[], None]]], on_step: Step | None) -> None:
    for name, fn in steps:
        if on_step is not None:
            on_step(name)
        fn()


def refresh_trips(spark, source: RawSource, wh: Warehouse, clock=None,
                  on_step: Step | None = None) -> DataFrame:
    """Raw trips -> bronze -> silver; returns silver read back."""
    _run([("bronze_trips", lambda: load_bronze_trips(spark, source, wh, clock)),
          ("silver_trips", lambda: build_silver_trips(spark, wh))], on_step)
    return wh.silver_trips(spark).read()


def refresh_locations(spark, source: RawSource, wh: Warehouse, clock=None,
                      on_step: Step | None = None) -> DataFrame:
    """Raw zones -> bronze -> silver; returns silver read back."""
    _run([("bronze_locations", lambda: load_bronze_locations(spark, source, wh, clock)),
          ("silver_locations", lambda: build_silver_locations(spark, wh))], on_step)
    return wh.silver_locations(spark).read()


def refresh_gold(spark, wh: Warehouse, on_step: Step | None = None) -> DataFrame:
    """dim_location, then fact_trip from the stored silver tables."""
    _run([("dim_location", lambda: build_dim_location(spark, wh)),
          ("fact_trip", lambda: build_fact_trip(spark, wh))], on_step)
    return wh.fact_trip(spark).read()


def refresh_all(spark, trips_source: RawSource, zones_source: RawSource, wh: Warehouse,
                clock: RunClock | None = None, on_step: Step | None = None) -> DataFrame:
    """Both raw-to-silver branches, then gold; one clock for the run.
    Any failed step raises and later steps do not run."""
    clock = clock or RunClock()
    refresh_trips(spark, trips_source, wh, clock, on_step)
    refresh_locations(spark, zones_source, wh, clock, on_step)
    fact = refresh_gold(spark, wh, on_step)
    _record_refresh(spark, wh)
    return fact


# ----------------------------------------------------------- earlier refreshes
REFRESH_LOG = "_refreshes"


class RefreshGone(RuntimeError):
    """The state to restore was never recorded or is no longer whole in storage."""


def _refreshes(spark: SparkSession, wh: Warehouse) -> list[dict]:
    """The states that refreshes left: for every table its version, files and bytes, and
    ``before``, the place in this list (from 1) of the state that the refresh replaced."""
    folder, fs = hadoop_path(spark, f"{wh.root.rstrip('/')}/{REFRESH_LOG}")
    names = [st.getPath().toString() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    names = [n for n in names if n.endswith(".json")]
    return [json.loads(r.value) for r in spark.read.text(names, wholetext=True).select(
        "value", "_metadata.file_name").orderBy("file_name").collect()] if names else []


def _record_refresh(spark: SparkSession, wh: Warehouse, before: int | None = None) -> None:
    """Note the versions that the tables have now, as the state after the newest one or after ``before``."""
    last = len(_refreshes(spark, wh))
    tables = {name: [t.version, *t.stored_size(t.version)] for name, t in wh.tables(spark).items()}
    entry = json.dumps({"before": last if before is None else before, "tables": tables})
    if not create_once(spark, f"{wh.root.rstrip('/')}/{REFRESH_LOG}/{last + 1:020d}.json", entry):
        raise ConcurrentWrite(f"another refresh of {wh.root} ended at the same time")


def restore_earlier_refresh(spark: SparkSession, wh: Warehouse, back: int = 1) -> DataFrame:
    """Return all six tables to their rows after an earlier full refresh,
    ``back`` refreshes before the newest; returns the fact.

    Raises :class:`RefreshGone`, and changes no table, if any of them no longer
    has that state whole in storage.  The restored state is recorded at the end
    only, so after a stop part-way the same call reaches the same state."""
    if back < 1:
        raise ValueError("back must be at least 1")
    log = _refreshes(spark, wh)
    at = len(log)
    for _ in range(back):
        at = log[at - 1]["before"] if at else 0
    if not at:
        raise RefreshGone(f"{wh.root} has no full refresh {back} before the newest")
    state, tables = log[at - 1], wh.tables(spark)
    gone = [n for n, (version, *size) in state["tables"].items()
            if not tables[n].has_version(version) or tables[n].stored_size(version) != size]
    if gone:
        raise RefreshGone(f"files of {', '.join(gone)} are missing from storage")
    for name, (version, *_) in state["tables"].items():
        tables[name].restore(version)
    _record_refresh(spark, wh, state["before"])
    return wh.fact_trip(spark).read()


# --------------------------------------------------------------- reprocess
def _day_range(day: date | str):
    d = day if isinstance(day, date) else datetime.strptime(day, "%Y-%m-%d").date()
    nxt = d + timedelta(days=1)
    return (F.lit(d.isoformat()).cast("date"), F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz"),
            F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz"))


def reprocess_trip_date(spark: SparkSession, wh: Warehouse, day: date | str) -> DataFrame:
    """Rebuild one trip date of silver trips and of the fact from the
    current bronze trips and dimension; other dates' folders are neither
    read nor rewritten.  Returns the fact rows of that date."""
    pin_utc(spark)
    d, start, end = _day_range(day)
    name = str(day)
    bronze = trips.conform_trips(wh.bronze_trips(spark).read())
    # A range on the raw pickup column reaches the Parquet scan as a filter.
    bronze = bronze.filter((F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < end))
    silver_day = trips.silver_from_conformed(bronze)
    silver_t, fact_t = wh.silver_trips(spark), wh.fact_trip(spark)
    _replace_day(silver_t, silver_day, name)
    fact_day = trips.fact_trip(silver_t.read().filter(F.col("trip_date") == d),
                               wh.dim_location(spark).read())
    _replace_day(fact_t, fact_day, name)
    return fact_t.read().filter(F.col("trip_date") == d)


def _replace_day(table: LayerTable, rows: DataFrame, day: str) -> None:
    """Replace one date's rows; a date that now has none is dropped alone."""
    table.replace_partitions(rows, emptied=[f"trip_date={day}"])


# ------------------------------------------------------------- feed merges
def merge_feed_into_silver(spark: SparkSession, wh: Warehouse, feed_silver: DataFrame,
                           clock: RunClock | None = None,
                           label: str = specs.FEED_SOURCE_LABEL, meta: dict | None = None) -> None:
    """Upsert feed trips (silver form) into the stored silver trips by
    natural key, rewriting only the trip dates the feed touches.  Stored trips
    that the feed surely lacks are copied as they lie, without a shuffle.

    The merged dates go to new folders, which one log entry then puts in the
    place of the old ones, so a failure at any point leaves the table as it
    was.  :func:`update_fact_trip` finds what the merge changed."""
    from layerloom.operators.star import broadcast_if_small
    from layerloom.plans.feed import merge_into_silver

    ensure_checkpoint_dir(spark)
    table = wh.silver_trips(spark)
    since = table.version
    incoming = stamp_audit(feed_silver.select(*specs.SILVER_TRIP_COLUMNS), label, clock).checkpoint()
    dates = broadcast_if_small(incoming.select("trip_date").distinct())
    stored = table.read(since).join(dates, "trip_date", "left_semi")
    near, kept = split_by_keys(stored, incoming, specs.TRIP_KEY)
    table.replace_partitions(kept.unionByName(merge_into_silver(near, incoming)), meta, since=since, rebalance=False)


# ------------------------------------------------------------ zone changes
def apply_zone_revisions(spark: SparkSession, wh: Warehouse, revisions: DataFrame,
                         as_of: datetime | str = "2025-12-01 00:00:00",
                         clock: RunClock | None = None,
                         label: str = "raw/zone_revisions") -> DataFrame:
    """Apply the change log up to ``as_of`` to the stored silver zones.
    Unchanged rows keep their audit values; changed or added rows are
    stamped by this run.  Rerunning with the same log changes nothing."""
    from layerloom.plans.zones import zones_as_of

    ensure_checkpoint_dir(spark)
    table = wh.silver_locations(spark)
    since = table.version
    stored = table.read(since)
    zone_cols = list(specs.SILVER_ZONE_COLUMNS)
    applied = zones_as_of(stored, revisions, as_of)
    same = applied.join(stored, zone_cols, "inner").select(*stored.columns)
    changed = stamp_audit(applied.join(stored.select(*zone_cols), zone_cols, "left_anti"), label, clock)
    table.write(same.unionByName(changed).checkpoint(), mode="enforce", since=since)
    return table.read().select(*zone_cols)


# ---------------------------------------------------------- daily refresh
def refresh_all_incremental(spark: SparkSession, wh: Warehouse, feed_silver: DataFrame, revisions: DataFrame,
                            clock: RunClock | None = None, on_step: Step | None = None) -> DataFrame:
    """Bring all tables up to date with the trip feed (silver form) and the
    zone change log; returns the fact read back.

    Each step can be run again: the merges replace rows by key, and the fact
    takes up whatever changed since its own version, so a run that stopped
    anywhere is made good by the next one.  The same inputs again change no
    row, audit values aside.  Any failed step raises and later steps do not run."""
    clock = clock or RunClock()
    _run([("silver_trips", lambda: merge_feed_into_silver(spark, wh, feed_silver, clock)),
          ("silver_locations", lambda: apply_zone_revisions(spark, wh, revisions, clock=clock)),
          ("dim_location", lambda: build_dim_location(spark, wh)),
          ("fact_trip", lambda: update_fact_trip(spark, wh))], on_step)
    return wh.fact_trip(spark).read()


# ------------------------------------------------------------ other formats
def import_delta_silver_trips(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame:
    """Take over silver trips stored as a Delta table: the rows of its newest
    version replace all silver trips, audit values included.  The Delta folder
    is not changed.  A table that can't be read right, or lacks a column, raises
    before anything is written."""
    from layerloom.sources.delta import read_delta

    pin_utc(spark)
    rows = read_delta(spark, path)
    rows = rows.select(*[F.col(c).cast(specs.SILVER_TRIP_TYPES[c]).alias(c) for c in specs.SILVER_TRIP_TABLE_COLUMNS])
    wh.silver_trips(spark).write(rows, mode="enforce", partition_by=DATE_PARTITION)
    return wh.silver_trips(spark).read()


def export_gold_as_delta(spark: SparkSession, wh: Warehouse, folder: str) -> dict[str, int]:
    """Publish the dimension and the fact as Delta tables below ``folder``,
    each as a new version that replaces all rows; returns the versions."""
    from layerloom.sinks.delta import write_delta

    return {name: write_delta(table.read(), f"{folder.rstrip('/')}/{name}")
            for name, table in (("dim_location", wh.dim_location(spark)), ("fact_trip", wh.fact_trip(spark)))}


# --------------------------------------------------------------- accounting
def reconcile(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Account for every stored bronze trip in silver and in the fact, by
    pickup date.  Raises :class:`~layerloom.plans.reconcile.LayersDisagree`, with
    the dates, if rows or revenue were lost or added on the way."""
    from layerloom.plans.reconcile import LayersDisagree, broken_dates, reconcile_layers

    pin_utc(spark)
    ensure_checkpoint_dir(spark)
    accounts = reconcile_layers(wh.bronze_trips(spark).read(), wh.silver_trips(spark).read(),
                                wh.fact_trip(spark).read()).checkpoint()
    broken = [str(r.trip_date) for r in broken_dates(accounts).select("trip_date").orderBy("trip_date").collect()]
    if broken:
        raise LayersDisagree(f"bronze, silver and fact trips don't add up on {', '.join(broken)}")
    return accounts
