"""Sources and sinks: declared schemas, validated reads and the durable table store."""

from uptake.sources.schemas import SOURCE_SCHEMAS, REQUIRED_COLUMNS
from uptake.sources.reader import Sources, SourceSchemaError, load_sources, read_source, read_sources
from uptake.sources.store import TableStore, materialize, storage_root

__all__ = [
    "SOURCE_SCHEMAS",
    "REQUIRED_COLUMNS",
    "Sources",
    "SourceSchemaError",
    "load_sources",
    "read_source",
    "read_sources",
    "materialize",
    "TableStore",
    "storage_root",
]
