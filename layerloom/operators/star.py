"""Star-schema lookups: attach a dimension's surrogate key to fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension (in rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it has at most
    ``max_rows`` rows (a bounded count on the small side only).  Above the
    bound the join stays a shuffle join, which AQE may still convert or
    split for skew at run time."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_key(facts: DataFrame, dim: DataFrame, fact_id: str, dim_id: str,
               dim_key: str, out: str, drop_id: bool = True) -> DataFrame:
    """Left-join ``dim`` (unique on ``dim_id``) to add ``out`` = the
    dimension key of ``facts[fact_id]``; NULL when the dimension has no such
    id.  Row count is preserved.

    The same ``dim`` may be looked up in several roles: each role only
    aliases it, so Spark builds the dimension once and reuses that work.
    """
    role = f"_{out}"
    side = dim.alias(role)
    joined = facts.alias("_facts").join(
        side, F.col(f"_facts.`{fact_id}`") == F.col(f"{role}.`{dim_id}`"), "left")
    keep = [F.col(f"_facts.`{c}`") for c in facts.columns if not (drop_id and c == fact_id)]
    return joined.select(*keep, F.col(f"{role}.`{dim_key}`").alias(out))
