"""Readers: the bank's extract tables, raw uploaded files and headed CSV files."""

from .tables import PortfolioTables, load_tables
from .uploads import (
    decode_upload_lines,
    upload_headers,
    read_delimited_upload,
    split_fields,
    detect_delimiter,
    input_profile,
)

__all__ = [
    "PortfolioTables", "load_tables", "decode_upload_lines",
    "upload_headers", "read_delimited_upload", "split_fields", "detect_delimiter",
    "input_profile",
]
