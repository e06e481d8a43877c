"""Readers and loaders for landed trip files, text exports and lookups."""

from tripmart.sources.files import (
    file_load_status,
    infer_file_schema,
    load_matching,
    load_raw,
    load_seed,
    matching_files,
    normalize_raw,
    pending_files,
    read_landed_trips,
    scan_parquet,
)

__all__ = [
    "file_load_status",
    "infer_file_schema",
    "load_matching",
    "load_raw",
    "load_seed",
    "matching_files",
    "normalize_raw",
    "pending_files",
    "read_landed_trips",
    "scan_parquet",
]
