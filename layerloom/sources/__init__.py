"""Readers for raw files (CSV, JSON Lines, Parquet) and for the trip feed."""

from layerloom.sources.files import (
    ALLOWED_FORMATS, read_as, read_raw, scan_csv, scan_json, scan_parquet,
)

__all__ = ["ALLOWED_FORMATS", "read_as", "read_raw", "scan_csv", "scan_json", "scan_parquet"]
