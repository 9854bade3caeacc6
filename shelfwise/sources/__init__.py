"""Reading the raw sources and reading or writing built tables."""

from shelfwise.sources.tables import (
    SOURCE_COLUMNS,
    load_sources,
    read_source,
    source_schema,
)
from shelfwise.sources.storage import (
    TableStore,
    job_folder,
    read_table,
    state_root,
    write_table,
)

__all__ = [
    "SOURCE_COLUMNS",
    "TableStore",
    "job_folder",
    "read_table",
    "load_sources",
    "read_source",
    "source_schema",
    "state_root",
    "write_table",
]
