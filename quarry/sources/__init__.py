"""Readers and writers."""

from quarry.sources.readers import (
    all_text_schema,
    csv_fields,
    flatten_header,
    read_table,
    scan_csv,
    scan_json_pages,
    scan_parquet,
    scan_sheet_export,
    scan_text_lines,
    scan_whole_files,
    table_path,
)

__all__ = [
    "all_text_schema", "csv_fields", "flatten_header", "read_table", "scan_csv", "scan_json_pages",
    "scan_parquet", "scan_sheet_export", "scan_text_lines", "scan_whole_files", "table_path",
    
]
