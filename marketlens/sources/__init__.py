"""Table schemas, scans and sinks."""

from marketlens.sources.schemas import TABLE_SCHEMAS, schema_of
from marketlens.sources.tables import (
    read_table,
    snapshot_scan,
    stream_table,
    table_path,
    table_scan,
    trailing_partitions,
)
from marketlens.sources.files import (
    csv_sink,
    csv_source,
    dated_report_path,
    dated_report_sink,
    multi_section_sink,
)

__all__ = [
    "TABLE_SCHEMAS",
    "schema_of",
    "read_table",
    "snapshot_scan",
    "stream_table",
    "table_path",
    "table_scan",
    "trailing_partitions",
    "csv_sink",
    "csv_source",
    "dated_report_path",
    "dated_report_sink",
    "multi_section_sink",
]
