"""Raw file readers behind an allow-list of format names.

The format name is matched exactly and case-sensitively; any other name is
refused before anything is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Format names a raw source may be declared with.
ALLOWED_FORMATS = ("csv", "json", "parquet")

CORRUPT_COLUMN = "_corrupt_record"


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             line_breaks: bool = True) -> DataFrame:
    """CSV with a header line.  Without a schema, types are inferred (one
    extra pass over the file); pass a schema in production to skip it.
    Empty fields become NULL; quoted text such as ``N/A`` stays text.  Quoted
    fields may hold doubled quotes and line breaks.  A file with line breaks
    in fields can only be read from its start, by one task; with
    ``line_breaks=False``, which such files must not use, many tasks share a
    large file."""
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("escape", '"').option("multiLine", line_breaks)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines.  Lines that do not parse are kept, with their text in
    ``_corrupt_record`` and every other column NULL."""
    reader = (spark.read.option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT_COLUMN))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet with its stored schema (or a projection of it)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


_READERS = {"csv": scan_csv, "json": scan_json, "parquet": scan_parquet}


def read_raw(spark: SparkSession, path: str, fmt: str,
             schema: StructType | str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a raw file by format name from :data:`ALLOWED_FORMATS`;
    ``line_breaks`` is that of :func:`scan_csv`.

    Raises ``ValueError`` for any other name (``CSV`` and ``xml`` included).
    """
    if fmt not in _READERS:
        raise ValueError(
            f"unsupported raw format {fmt!r}; expected one of {', '.join(ALLOWED_FORMATS)}")
    options = {"line_breaks": line_breaks} if fmt == "csv" else {}
    return _READERS[fmt](spark, path, schema, **options)


def read_as(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a raw file by format name and return ``schema``'s columns cast
    to its types (values that don't convert become NULL)."""
    df = read_raw(spark, path, fmt)
    have = set(df.columns)
    from pyspark.sql import functions as F
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in have
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
