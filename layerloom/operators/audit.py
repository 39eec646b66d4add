"""Audit columns: when a row was loaded, and from where."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

# Names of the three audit columns, in the order they are appended.
AUDIT_COLUMNS = ("_ingested_date", "_data_source", "_load_timestamp")


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunClock:
    """The start time of one run (UTC wall time).  Inject a fixed one for
    reproducible output; by default it is the moment the clock is made."""

    started: datetime = field(default_factory=_utc_now)

    def load_timestamp(self):
        return F.lit(self.started.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

    def ingested_date(self):
        return F.lit(self.started.strftime("%Y-%m-%d")).cast("date")


def stamp_audit(df: DataFrame, source: str, clock: RunClock | None = None) -> DataFrame:
    """Append the run's date, the source label and the run's start time.

    All three are literals, so every row carries the same values and the
    expression folds to a constant (no per-row clock reads)."""
    clock = clock or RunClock()
    return df.withColumns({
        "_ingested_date": clock.ingested_date(),
        "_data_source": F.lit(source),
        "_load_timestamp": clock.load_timestamp(),
    })


def strip_audit(df: DataFrame) -> DataFrame:
    """Drop the audit columns (gold tables carry none)."""
    return df.drop(*AUDIT_COLUMNS)
