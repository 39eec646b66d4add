"""Web archive records whose payloads are stored once.

An archive folder holds two tables: ``payloads`` with the bytes of each
different payload under their SHA-256 digest, and ``records`` with the exact
header of every record and the digest of its payload.  A join gives the
original records back.  The first record of a payload is a ``response``; later
ones are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerloom.operators.quality import first_per_key

_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of numbers to the base 32 as Spark writes them, and the signs of base32 text.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of binary ``data`` as 32 upper-case base32 characters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("unnamed")), F.lit(">"))


def _headers(date: str) -> Column:
    """The WARC header and the HTTP header of a record, with the empty line behind each."""
    size = F.col("payload_bytes").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "), size,
                    F.lit(_END * 2))
    first = F.col("record_id").eqNullSafe(F.col("first_id"))
    # A line break or a space would end the field.
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    fields = [("WARC-Type", F.when(first, "response").otherwise("revisit")), ("WARC-Record-ID", _record_uri(F.col("record_id"))),
              ("WARC-Date", F.lit(date)), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
              ("WARC-Refers-To", F.when(~first, _record_uri(F.col("first_id")))),
              ("WARC-Profile", F.when(~first, _SAME_PAYLOAD)),
              ("Content-Type", F.lit("application/http; msgtype=response")),
              ("Content-Length", (F.length(http) + F.when(first, F.col("payload_bytes")).otherwise(0)).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null, and so left out, without a value
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END * 2), http).cast("binary")


def write_archive(records: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write ``records`` (``record_id``, ``url``, ``payload`` as text or bytes) to a new archive in ``folder``.

    Every row becomes a record, repeated rows too.  A null payload is empty; a
    null URL leaves its field out.  Of records with equal payloads those with
    the smallest id are responses, and a record without an id comes last.
    ``date`` defaults to now.  Other columns are ignored.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = records.select("record_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Each task passes on one copy of a payload at most.
    firsts = first_per_key(rows.select("digest", "record_id", "payload"), ["digest"], ["record_id"])
    firsts.withColumnRenamed("record_id", "first_id").write.parquet(f"{folder}/payloads")
    firsts = records.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first_id")
    small = rows.select("record_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        base32_sha1(F.col("payload")).alias("payload_digest"))
    small.join(firsts, "digest").select("record_id", _headers(stamp).alias("header"), "digest").write.parquet(
        f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: ``record_id``, its exact ``header`` and its whole ``payload``.

    Fails if a stored payload no longer has its digest.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payload = F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary"))
    return spark.read.parquet(f"{folder}/records").join(
        payloads.select("digest", payload.alias("payload")), "digest").select("record_id", "header", "payload")


def header_field(name: str) -> Column:
    """The value of a field in ``header``; null if the record doesn't have it."""
    value = F.regexp_extract(F.col("header").cast("string"), f"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def export_warc(spark: SparkSession, archive: str, folder: str, compression: str = "gzip") -> None:
    """Write the archive as WARC 1.1 files, in which revisit records have no payload."""
    records = read_archive(spark, archive)
    block = F.when(header_field("WARC-Type") == "response", F.concat("header", "payload")).otherwise(F.col("header"))
    # A record ends with two line breaks, as a line of a text file does with its separator.
    records.select(block.cast("string")).write.option("lineSep", _END * 2).option("compression", compression).text(folder)
