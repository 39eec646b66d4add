"""Reading trip feed lines: one JSON object per line, schemas drifting.

A line is a trip object when its payload, trimmed of white space, parses as
exactly one JSON object.  Parsing uses Spark's semi-structured VARIANT type,
so a field can be looked up by exact name whatever its JSON type, and
numbers sent as text convert like numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Reasons a feed line is not a trip object.
REASON_EMPTY = "empty"
REASON_NOT_OBJECT = "not_object"
REASON_NOT_JSON = "not_json"


def trimmed(payload: Column | str) -> Column:
    """Payload without leading or trailing white space."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.regexp_replace(p, r"^\s+|\s+$", "")


def parsed(text: Column) -> Column:
    """The only JSON value of ``text`` as an array of one VARIANT, else NULL.

    A parser stops after the first value.  Inside brackets, further values must
    be separated; as a field, what follows a comma must be another field.  Text
    that parses both ways is one value.  A repeated field name makes an
    object unreadable, since it is unclear which value counts."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(as_field.isNotNull(), listed)


def line_problem(payload: Column | str) -> Column:
    """``empty``, ``not_object`` or ``not_json``; NULL for a trip object."""
    t = trimmed(payload)
    return (F.when(t.isNull() | (t == ""), F.lit(REASON_EMPTY))
            .when(parsed(t).isNull(), F.lit(REASON_NOT_JSON))
            .when(~t.startswith("{"), F.lit(REASON_NOT_OBJECT)))


def object_fields(df: DataFrame, payload: str, fields: list[str] | tuple[str, ...],
                  keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Trip-object lines only, with each named top-level field as text
    (JSON numbers become their decimal text; JSON null and missing fields
    become NULL).  ``keep`` columns are carried along."""
    text = trimmed(payload)
    read = df.select(*keep, F.when(text.startswith("{"), parsed(text)).alias("_v"))
    values = F.struct(*[F.try_variant_get("_v", _path(f), "string").alias(f) for f in fields])
    # Unpacked as a list of one object or none: Spark moves conditions on the fields below a selection, and
    # would read each line again for every mention of a field, but not below this.
    return read.select(*keep, F.inline(F.when(F.col("_v").isNotNull(), F.array(values))))


def _path(name: str) -> str:
    # Bracket notation keeps names with dots or spaces exact.
    if name.isidentifier():
        return "$[0]." + name
    return "$[0]['" + name.replace("'", "\\'") + "']"
