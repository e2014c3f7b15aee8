"""Reader and writer options for CSV and JSON exports."""

from uuid import uuid4

_FORMAT_OPTIONS = {
    # RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # JSON Lines. The default format would truncate timestamps to milliseconds.
    "json": {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}

# Multiline CSV files are not splittable (one task reads each), so cap the rows per file.
_ROWS_PER_FILE = 1_000_000


def get_write_options(file_format: str) -> dict[str, str]:
    """Return writer options that preserve every value exactly."""
    return {**_FORMAT_OPTIONS[file_format], "maxRecordsPerFile": str(_ROWS_PER_FILE)}


def get_read_options(file_format: str) -> dict[str, str]:
    """Return reader options that round-trip data written with `get_write_options`."""
    options = {**_FORMAT_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format != "csv":
        return options
    # Spark reads any field matching `nullValue` as null, even if quoted. A random sentinel
    # matches no real string, so only unquoted empty fields become null.
    return {**options, "multiLine": "true", "nullValue": uuid4().hex}
