"""Writing results: lossless delimited text and external tables over it."""

from maskferry.sinks.text_table import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    TargetMismatch,
    append_csv,
    describe_table,
    read_csv_folder,
    register_external_table,
    target_status,
)

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "TargetMismatch",
    "append_csv",
    "describe_table",
    "read_csv_folder",
    "target_status",
]
