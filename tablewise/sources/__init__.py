"""Typed readers and writers."""

from tablewise.sources.tables import SCHEMAS, read_table
from tablewise.sources.files import (
    read_csv,
    read_json_records,
    read_table_or_empty,
    write_csv,
    write_snapshot,
)
