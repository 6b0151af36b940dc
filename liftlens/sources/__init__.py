"""Sources: landed tables, raw export files, the order feed and assignment archives."""

from liftlens.sources.archives import archive_member_inventory, read_tar_csv, scan_archive_rows
from liftlens.sources.exports import write_exports
from liftlens.sources.feed import parse_feed, quarantine_feed, split_feed, with_parsed_line
from liftlens.sources.files import (
    load_datasets,
    read_csv_text,
    read_json_lines,
    register_views,
    table_name_of,
)
from liftlens.sources.tables import read_source, source_path

__all__ = [
    "archive_member_inventory",
    "read_tar_csv",
    "scan_archive_rows",
    "write_exports",
    "parse_feed",
    "quarantine_feed",
    "split_feed",
    "with_parsed_line",
    "load_datasets",
    "read_csv_text",
    "read_json_lines",
    "register_views",
    "table_name_of",
    "read_source",
    "source_path",
]
