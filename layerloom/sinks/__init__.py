"""Layer tables: Parquet folders that are replaced whole or by partition,
with the schema rules of an evolving (bronze) or enforcing (silver, gold) sink."""

from layerloom.sinks.tables import LayerTable, SchemaMismatch

__all__ = ["LayerTable", "SchemaMismatch"]
