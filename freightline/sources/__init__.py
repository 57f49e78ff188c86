"""Reading extracts and writing result tables."""

from freightline.sources.buckets import BucketedTable
from freightline.sources.sinks import (
    merge_by_key, new_run_dir, overwrite_partitions, overwrite_table,
    table_dir, work_dir, write_version,
)
from freightline.sources.tables import (
    MissingColumnsError, conform_to_schema, read_declared, read_table, table_path,
)

__all__ = [
    "BucketedTable", "MissingColumnsError", "conform_to_schema", "merge_by_key", "new_run_dir",
    "overwrite_partitions", "overwrite_table", "read_declared",
    "read_table", "table_dir", "table_path", "work_dir", "write_version",
]
