from orderscope.sources.raw import (
    COLUMN_DEFAULTS,
    SOURCE_TABLES,
    conform,
    defaults_filled,
    load_table,
    read_jsonl,
    read_source,
    read_sources,
    table_path,
)

__all__ = [
    "COLUMN_DEFAULTS", "SOURCE_TABLES", "conform", "defaults_filled", "load_table",
    "read_jsonl", "read_source", "read_sources", "table_path",
]
