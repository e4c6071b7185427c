"""Table sources and sinks: in-place reads, bounded scans, file listings, writes."""

from stockweave.sources.tables import (
    read_table, table, scan_dates, bounded_scan, object_table, merge_versions,
)
