"""Sinks: partitioned Parquet folders, catalog tables and the raw line archive."""
from prepflow.sinks.catalog import add_table_columns, append_table, ensure_external_table
from prepflow.sinks.compaction import compact_files, read_compacted
from prepflow.sinks.parquet import append_parquet, overwrite_partitions, read_partitioned

__all__ = [
    "add_table_columns",
    "append_parquet",
    "append_table",
    "compact_files",
    "ensure_external_table",
    "overwrite_partitions",
    "read_compacted",
    "read_partitioned",
]
