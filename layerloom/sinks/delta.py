"""Writing tables in the public Delta format, for readers outside this library."""

from __future__ import annotations

import json
import time
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampNTZType

from layerloom.config import pin_utc
from layerloom.sinks.once import create_once, hadoop_path
from layerloom.sinks.tables import COMPRESSION, ConcurrentWrite
from layerloom.sources.delta import LOG_DIR, latest_version, live_files


def _added(spark: SparkSession, path: str, folder: str) -> list[dict]:
    """An action for every data file that Spark wrote to ``folder``."""
    written, fs = hadoop_path(spark, f"{path}/{folder}")
    files = [st for st in fs.listStatus(written) if st.getPath().getName().endswith(".parquet")]
    return [{"add": {"path": quote(f"{folder}/{st.getPath().getName()}"), "partitionValues": {}, "size": st.getLen(),
                     "modificationTime": st.getModificationTime(), "dataChange": True}} for st in files]


def write_delta(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as the next version of the Delta table in ``path``; returns its number.

    ``overwrite`` replaces all rows and the schema, ``append`` adds rows to a
    table with the same columns.  Files of earlier versions stay, so these can
    still be read by number.  Readers of protocol version 1 can read the table:
    zone-less times are stored as UTC instants.

    The data files come first, then one log entry names them all.  A write that
    stops before that leaves the earlier version the newest.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    spark, path = df.sparkSession, path.rstrip("/")
    pin_utc(spark)
    log, fs = hadoop_path(spark, f"{path}/{LOG_DIR}")
    version = latest_version(spark, path) + 1 if fs.exists(log) and fs.listStatus(log) else 0
    df = df.select(*[F.col(f"`{f.name}`").cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                     else F.col(f"`{f.name}`") for f in df.schema.fields])
    actions = [{"commitInfo": {"timestamp": int(time.time() * 1000), "operation": "WRITE",
                               "operationParameters": {"mode": mode.capitalize()}}}]
    schema = [(f.name, f.dataType) for f in df.schema.fields]
    if version:
        files, stored, partition_by = live_files(spark, path)
        if mode == "append" and (partition_by or schema != [(f.name, f.dataType) for f in stored.fields]):
            raise ValueError(f"the rows don't fit the columns of {path}")
        if mode == "overwrite":
            actions += [{"remove": {"path": f.path, "deletionTimestamp": int(time.time() * 1000), "dataChange": True}}
                        for f in files.select("path").collect()]
    else:
        actions.append({"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}})
    if mode == "overwrite" or not version:
        fields = [{"name": name, "type": kind.jsonValue(), "nullable": True, "metadata": {}} for name, kind in schema]
        actions.append({"metaData": {
            "id": str(uuid.uuid5(uuid.NAMESPACE_URL, path)), "format": {"provider": "parquet", "options": {}},
            "schemaString": json.dumps({"type": "struct", "fields": fields}), "partitionColumns": [],
            "configuration": {}, "createdTime": int(time.time() * 1000)}})
    folder = f"data-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", COMPRESSION).parquet(f"{path}/{folder}")
    actions += _added(spark, path, folder)
    if not create_once(spark, f"{path}/{LOG_DIR}/{version:020d}.json", "".join(json.dumps(a) + "\n" for a in actions)):
        raise ConcurrentWrite(f"another writer published version {version} of {path}")
    return version
