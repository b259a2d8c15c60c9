"""Sources and sinks: Parquet tables, tab-separated dumps, archives and the roster."""

from filingframe.sources.tables import (
    Tables,
    read_table,
    save_and_reload,
    scan_parquet,
    table_path,
    write_parquet,
)

__all__ = ["Tables", "read_table", "save_and_reload", "scan_parquet", "table_path",
           "write_parquet"]
