"""Reading tables in the public Delta format by replaying their transaction log.

The log is a folder of numbered commits, each a JSON file of actions: data
files added and removed, the schema, and what a reader must understand.  A
checkpoint sums up all commits before it as Parquet, after which they may be
deleted.  Spark replays the actions, so a long log is no burden to the driver;
the driver sees the list of live files only.
"""

from __future__ import annotations

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from layerloom.operators.star import broadcast_if_small
from layerloom.sinks.once import hadoop_path

LOG_DIR = "_delta_log"
ACTIONS = ("add struct<path: string, partitionValues: map<string, string>, size: bigint, modificationTime: bigint, "
           "dataChange: boolean, deletionVector: struct<storageType: string>>, "
           "remove struct<path: string, deletionTimestamp: bigint, dataChange: boolean>, "
           "metaData struct<id: string, format: struct<provider: string>, schemaString: string, "
           "partitionColumns: array<string>, configuration: map<string, string>, createdTime: bigint>, "
           "protocol struct<minReaderVersion: int, minWriterVersion: int, readerFeatures: array<string>, "
           "writerFeatures: array<string>>")
# What a table may demand of its readers: a time type that Spark has too.
READER_FEATURES = frozenset({"timestampNtz"})
_COMMIT = re.compile(r"(\d{20})\.json")
_CHECKPOINT = re.compile(r"(\d{20})\.checkpoint(?:\.(\d{10})\.(\d{10}))?\.parquet")


class UnsupportedTable(ValueError):
    """The table needs more of its readers than this one can do, or its log has gaps."""


def _log_files(spark: SparkSession, path: str, version: int | None) -> tuple[int, list[str], list[str]]:
    """The version to read, the files of the checkpoint to start from, and those of the commits after it."""
    folder, fs = hadoop_path(spark, f"{path}/{LOG_DIR}")
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    commits = {int(m[1]): n for n in names if (m := _COMMIT.fullmatch(n))}
    checkpoints: dict[tuple[int, int], list[str]] = {}
    for name in names:
        if m := _CHECKPOINT.fullmatch(name):
            checkpoints.setdefault((int(m[1]), int(m[3] or 1)), []).append(name)
    whole = {number: files for (number, parts), files in checkpoints.items() if len(files) == parts}
    newest = max([*commits, *whole], default=None)
    if newest is None:
        raise FileNotFoundError(f"{path} holds no Delta table")
    version = newest if version is None else version
    start = max((n for n in whole if n <= version), default=-1)
    missing = [n for n in range(start + 1, version + 1) if n not in commits]
    if missing or version > newest:
        raise UnsupportedTable(f"version {version} of {path} can't be read: its log lacks version {[*missing, version][0]}")
    at = lambda name: f"{path}/{LOG_DIR}/{name}"
    return version, [at(n) for n in whole.get(start, [])], [at(commits[n]) for n in range(start + 1, version + 1)]


def latest_version(spark: SparkSession, path: str) -> int:
    return _log_files(spark, path.rstrip("/"), None)[0]


def _actions(spark: SparkSession, path: str, version: int | None) -> DataFrame:
    _, checkpoint, commits = _log_files(spark, path, version)
    order = F.substring(F.col("_metadata.file_name"), 1, 20).cast("long").alias("version")
    parts = [spark.read.schema(ACTIONS).parquet(*checkpoint)] if checkpoint else []
    parts += [spark.read.schema(ACTIONS).json(commits)] if commits else []
    numbered = [part.select("*", order) for part in parts]
    return numbered[0].union(numbered[-1]) if len(numbered) > 1 else numbered[0]


def _check(path: str, protocol, metadata) -> None:
    """Refuse whatever could make rows come out wrong."""
    wanted = set(protocol.readerFeatures or []) if protocol.minReaderVersion >= 3 else set()
    mapping = (metadata.configuration or {}).get("delta.columnMapping.mode", "none")
    if protocol.minReaderVersion > 3 or wanted - READER_FEATURES:
        raise UnsupportedTable(f"{path} needs reader version {protocol.minReaderVersion} with {sorted(wanted)}")
    if mapping != "none":
        raise UnsupportedTable(f"{path} stores its columns under other names ({mapping})")


def live_files(spark: SparkSession, path: str, version: int | None = None) -> tuple[DataFrame, StructType, list[str]]:
    """The data files of a version (``path`` as in the log, ``partitionValues``), the schema and the partition columns."""
    actions = _actions(spark, path.rstrip("/"), version)
    newest = actions.agg(F.max_by("protocol", F.when(F.col("protocol").isNotNull(), F.col("version"))).alias("protocol"),
                         F.max_by("metaData", F.when(F.col("metaData").isNotNull(), F.col("version"))).alias("metadata")).first()
    if newest.protocol is None or newest.metadata is None:
        raise UnsupportedTable(f"the log of {path} names no protocol or schema")
    _check(path, newest.protocol, newest.metadata)
    # The last action on a file decides; a commit may remove a file and add it again.
    last = F.max_by(F.struct("add"), F.struct("version", F.col("add").isNotNull())).alias("last")
    files = (actions.filter("add IS NOT NULL OR remove IS NOT NULL").groupBy(F.coalesce("add.path", "remove.path").alias("path"))
             .agg(last).filter("last.add IS NOT NULL").select("path", "last.add.partitionValues", "last.add.deletionVector"))
    schema = StructType.fromJson(json.loads(newest.metadata.schemaString))
    return files, schema, list(newest.metadata.partitionColumns or [])


def read_delta(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of a Delta table at ``version`` (default: the newest), read by its log alone.

    Raises :class:`UnsupportedTable` if the table demands reader features
    other than :data:`READER_FEATURES`, or if log entries are missing."""
    path = path.rstrip("/")
    files, schema, partition_by = live_files(spark, path, version)
    listed = files.select("path", F.col("deletionVector").isNotNull().alias("has_deletions")).collect()
    if any(f.has_deletions for f in listed):
        raise UnsupportedTable(f"{path} marks rows as deleted outside its data files")
    if not listed:
        return spark.createDataFrame([], schema)
    # Paths are relative to the table, or whole ones, and always URL-encoded.
    paths = [p if re.match(r"\w+:/|/", p) else f"{path}/{p}" for p in (unquote(f.path) for f in listed)]
    stored = StructType([f for f in schema.fields if f.name not in partition_by])
    rows = spark.read.schema(stored).parquet(*paths)
    if partition_by:  # their values stand in the log, not in the data files
        name = F.substring_index(F.url_decode("path"), "/", -1)
        values = files.select(name.alias("_file"), *[F.col("partitionValues")[c].cast(schema[c].dataType).alias(c)
                                                     for c in partition_by])
        if values.groupBy("_file").count().filter("count > 1").head(1):
            raise UnsupportedTable(f"{path} has data files of the same name in several folders")
        rows = rows.select("*", F.col("_metadata.file_name").alias("_file")).join(broadcast_if_small(values), "_file")
    return rows.select(*[F.col(f"`{n}`") for n in schema.names])
