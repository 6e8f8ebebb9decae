"""Sources and sinks: raw extracts, CSV round trips and the versioned table store."""
from civicsift.sources.tables import (
    SRC_FILE,
    SRC_ROW,
    empty_table,
    extract_path,
    nullify_tokens,
    path_exists,
    read_csv,
    read_extract,
    write_csv,
)

__all__ = [
    "SRC_FILE", "SRC_ROW", "empty_table", "extract_path",
    "nullify_tokens", "path_exists", "read_csv", "read_extract", "write_csv",
]
