"""A layer table: a folder of Parquet data plus a small log of versions.

Each full write goes to a fresh data folder; only when Spark has committed it
is a new log entry published, by a single rename.  Readers always follow the
newest entry, so a job that dies part-way leaves the previous version whole.
In a table split by partition columns, the entry lists the folder that holds
each partition.  Replacing a partition (one trip date, say) writes a new folder
beside the old one, and the new entry names it instead.  So the other
partitions are neither read nor rewritten, and a replacement that stops at any
point leaves the old rows in place.

Two schema modes mirror the two kinds of layer:

* ``evolve`` (bronze): columns new to the stored schema are appended, stored
  columns missing from the input are written as NULL.
* ``enforce`` (silver, gold): an extra column or a changed type is refused
  before anything is written; missing columns are written as NULL.

Versions are numbered, and a writer publishes its version right after the one
that its rows come from.  If another writer took that number meanwhile, the
change is applied on top of the newer version, or refused if both touched the
same rows: no update is lost.

Old data folders are kept (like the files of older table versions); nothing
written by an earlier run is deleted.  So an older version can still be read,
and two versions tell which partitions changed between them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import NullType, StructField, StructType

from layerloom.sinks.once import create_once

LOG_DIR = "_log"
# Below a partition's folder, one folder for each time it was written.
WRITTEN = "written"
# Partitions that a task writes side by side.  Only rows of further ones are sorted, which can spill to disk.
OPEN_FILES = 8
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Half the size of Spark's default for hashed keys, which fill most of the fact.
COMPRESSION = "zstd"


class SchemaMismatch(ValueError):
    """The rows to write do not fit the stored table's schema."""


class ConcurrentWrite(RuntimeError):
    """Another writer changed the same rows since they were read."""


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def partition_name(column: str, value: str) -> str:
    """How a partition is named in the log and on disk; signs with a meaning in paths are written as ``%XX``."""
    return f"{column}=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes in this block keep up to :data:`OPEN_FILES` partitions open in a task instead of sorting its rows."""
    before = spark.conf.get(_OPEN_FILES_CONF)
    spark.conf.set(_OPEN_FILES_CONF, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_CONF, before)


class LayerTable:
    """A versioned Parquet table at ``path`` (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._hpath = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hpath(self.path).getFileSystem(conf)

    # ----------------------------------------------------------------- log
    def _log_entries(self) -> list[int]:
        log = self._hpath(f"{self.path}/{LOG_DIR}")
        if not self._fs.exists(log):
            return []
        out = []
        for st in self._fs.listStatus(log):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def _read_entry(self, n: int) -> dict:
        stream = self._fs.open(self._hpath(f"{self.path}/{LOG_DIR}/{n:020d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def current(self) -> dict | None:
        """The newest published entry, or None for a table never written."""
        entries = self._log_entries()
        return self._read_entry(entries[-1]) if entries else None

    @property
    def version(self) -> int:
        """The number of the newest version; 0 for a table never written."""
        return max(self._log_entries(), default=0)

    def _publish(self, entry: dict, version: int) -> bool:
        """Make ``entry`` the given version; False if that version exists already."""
        return create_once(self.spark, f"{self.path}/{LOG_DIR}/{version:020d}.json", json.dumps(entry))

    # ---------------------------------------------------------------- read
    def exists(self) -> bool:
        return bool(self._log_entries())

    @property
    def schema(self) -> StructType | None:
        entry = self.current()
        return StructType.fromJson(entry["schema"]) if entry else None

    @property
    def partition_by(self) -> list[str]:
        entry = self.current()
        return list(entry.get("partition_by", [])) if entry else []

    def metadata(self, key: str, default=None):
        entry = self.current()
        return (entry or {}).get("meta", {}).get(key, default)

    def data_path(self) -> str:
        entry = self.current()
        if entry is None:
            raise FileNotFoundError(f"layer table {self.path} has never been written")
        return f"{self.path}/{entry['data']}"

    def has_version(self, version: int) -> bool:
        return version in self._log_entries()

    def changed_partitions(self, since: int, until: int) -> list[str] | None:
        """Partitions (``column=value``) whose rows were written anew between two versions.
        None if all rows were, or if the table isn't partitioned."""
        before, after = self._read_entry(since), self._read_entry(until)
        if before["data"] != after["data"] or not after.get("partition_by"):
            return None
        return sorted({part.rpartition("/")[0] for part in {*before["parts"]} ^ {*after["parts"]}})

    def read(self, version: int | None = None, partitions: Sequence[str] | None = None) -> DataFrame:
        """The rows of a version (default: the newest), with the stored column order and types.
        ``partitions`` (``column=value``) limits them to these."""
        entry = self.current() if version is None else self._read_entry(version)
        if entry is None:
            raise FileNotFoundError(f"layer table {self.path} has never been written")
        if partitions is not None:
            wanted = set(partitions)
            entry = {**entry, "parts": [p for p in entry["parts"] if p.rpartition("/")[0] in wanted]}
        schema = StructType.fromJson(entry["schema"])
        base = f"{self.path}/{entry['data']}"
        if entry.get("partition_by"):
            if not entry["parts"]:
                return self.spark.createDataFrame([], schema)
            reader = self.spark.read.schema(schema).option("basePath", base)
            df = reader.parquet(*[f"{base}/{part}" for part in entry["parts"]])
        else:
            df = self.spark.read.schema(schema).parquet(base)
        return df.select(*[F.col(f"`{n}`") for n in schema.names])

    def _write_parts(self, df: DataFrame, data: str, partition_by: Sequence[str]) -> list[str]:
        """Write rows into new folders below their partitions; returns those folders."""
        mark = uuid.uuid4().hex[:12]
        with side_by_side(df.sparkSession):
            (df.withColumn(WRITTEN, F.lit(mark)).write.mode("append").option("compression", COMPRESSION)
             .partitionBy(*partition_by, WRITTEN).parquet(f"{self.path}/{data}"))
        found = self._fs.globStatus(self._hpath(f"{self.path}/{data}/" + "*/" * len(partition_by) + f"{WRITTEN}={mark}"))
        names = [str(st.getPath().toString()).split("/")[-len(partition_by) - 1:] for st in (found or [])]
        return sorted("/".join(n) for n in names)

    # --------------------------------------------------------------- write
    def _aligned(self, df: DataFrame, mode: str) -> tuple[DataFrame, StructType]:
        stored = self.schema
        incoming = _nullable(df.schema)
        if stored is None or mode == "replace":
            return df, incoming
        have = {f.name: f for f in incoming.fields}
        changed = [n for n in stored.names if n in have
                   and not isinstance(have[n].dataType, NullType)
                   and have[n].dataType != stored[n].dataType]
        if changed:
            detail = ", ".join(f"{n}: {stored[n].dataType.simpleString()} -> "
                               f"{have[n].dataType.simpleString()}" for n in changed)
            raise SchemaMismatch(f"column types differ from {self.path}: {detail}")
        extra = [f for f in incoming.fields if f.name not in stored.names]
        if extra and mode == "enforce":
            raise SchemaMismatch(
                f"columns not in {self.path}: {', '.join(f.name for f in extra)}")
        target = StructType(list(stored.fields) + (extra if mode == "evolve" else []))
        cols = [(F.col(f"`{f.name}`").cast(f.dataType) if f.name in have
                 else F.lit(None).cast(f.dataType)).alias(f.name) for f in target.fields]
        return df.select(*cols), target

    def write(self, df: DataFrame, mode: str = "enforce",
              partition_by: Sequence[str] = (), meta: dict | None = None,
              rebalance: bool = True, since: int | None = None) -> None:
        """Replace all rows.  ``mode`` is ``enforce``, ``evolve`` or
        ``replace`` (take the input's schema as the new one).

        With ``partition_by``, rows are first rebalanced on the partition
        columns: adaptive execution then splits large partition values over
        several tasks and merges small ones, so each folder gets a few
        well-sized files instead of one file per task.  Pass
        ``rebalance=False`` when the rows already arrive clustered by the
        partition columns (e.g. read from a table split the same way), to
        save that shuffle.  ``since`` is the version that the rows were made
        from, if they come from this table; :class:`ConcurrentWrite` is raised
        if it is no longer the newest."""
        if mode not in ("enforce", "evolve", "replace"):
            raise ValueError(f"unknown schema mode {mode!r}")
        version = self.version if since is None else since
        aligned, schema = self._aligned(df, mode)
        folder = f"data-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
        if partition_by and rebalance:
            aligned = aligned.hint("rebalance", *partition_by)
        entry = {"data": folder, "schema": json.loads(schema.json()), "partition_by": list(partition_by),
                 "meta": {**(self._read_entry(version).get("meta", {}) if version else {}), **(meta or {})}}
        if partition_by:
            entry["parts"] = self._write_parts(aligned, folder, partition_by)
        else:
            aligned.write.mode("errorifexists").option("compression", COMPRESSION).parquet(f"{self.path}/{folder}")
        if not self._publish(entry, version + 1):
            raise ConcurrentWrite(f"another writer changed {self.path} since version {version}")

    def replace_partitions(self, df: DataFrame, meta: dict | None = None, emptied: Sequence[str] = (),
                           since: int | None = None, mode: str = "enforce", rebalance: bool = True) -> None:
        """Replace only the partitions that ``df`` has rows for, and drop the
        ``emptied`` ones (``column=value``) if it has none for them.

        The table must be partitioned; ``mode`` says whether the rows must fit
        its schema (``enforce``) or may bring new columns (``evolve``), which are
        NULL in all other partitions.  These are not touched.  ``rebalance`` is
        that of :meth:`write`.  ``since`` is
        the version that the rows were made from (default: the newest).  Raises
        :class:`ConcurrentWrite` if one of these partitions has changed since.
        """
        since = since or self.version
        before = self._read_entry(since) if since else {}
        if not before.get("partition_by"):
            raise ValueError(f"{self.path} is not a partitioned layer table")
        aligned, schema = self._aligned(df, mode)
        if rebalance:
            aligned = aligned.hint("rebalance", *before["partition_by"])
        new = self._write_parts(aligned, before["data"], before["partition_by"])
        gone = {part.rpartition("/")[0] for part in new} | set(emptied)

        def replaced(entry: dict, version: int) -> dict:
            changed = self.changed_partitions(since, version)
            if changed is None or gone & set(changed) or entry["schema"] != before["schema"]:
                raise ConcurrentWrite(f"another writer changed the same rows of {self.path} since version {since}")
            return {**entry, "schema": json.loads(schema.json()), "parts": new + [p for p in entry["parts"] if p.rpartition("/")[0] not in gone]}

        self._amend(replaced, meta)

    def _amend(self, change: Callable[[dict, int], dict], meta: dict | None) -> None:
        """Publish ``change`` of the newest entry, anew if another writer was faster."""
        while True:
            version = self.version
            entry = self._read_entry(version)
            entry = {**change(entry, version), "meta": {**entry.get("meta", {}), **(meta or {})}}
            if self._publish(entry, version + 1):
                return

    def stored_size(self, version: int) -> list[int]:
        """Files and bytes that a version has in storage; less than once written if some are gone."""
        entry = self._read_entry(version)
        base = f"{self.path}/{entry['data']}"
        folders = [f"{base}/{part}" for part in entry["parts"]] if entry.get("partition_by") else [base]
        found = [self._fs.getContentSummary(p) for p in map(self._hpath, folders) if self._fs.exists(p)]
        return [sum(f.getFileCount() for f in found), sum(f.getLength() for f in found)]

    def restore(self, version: int) -> None:
        """Make an older version's rows, schema and metadata the newest version again."""
        if not self._publish(self._read_entry(version), (newest := self.version) + 1):
            raise ConcurrentWrite(f"another writer changed {self.path} since version {newest}")

    def set_metadata(self, meta: dict) -> None:
        """Publish the current data again with updated metadata."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        self._amend(lambda entry, version: entry, meta)
