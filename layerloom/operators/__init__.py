"""Table-agnostic ``DataFrame -> DataFrame`` operators."""
