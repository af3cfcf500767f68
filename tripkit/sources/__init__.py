"""Reading and writing trip tables and listing their files."""

from tripkit.sources.trips import (
    read_model_scores,
    read_resubmissions,
    read_trips,
    table_path,
    union_trips,
    write_trips,
)
from tripkit.sources.files import file_inventory

__all__ = [
    "file_inventory",
    "read_model_scores",
    "read_resubmissions",
    "read_trips",
    "table_path",
    "union_trips",
    "write_trips",
]
