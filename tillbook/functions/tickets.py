"""Ticket attributes derived from ticket ids and delivery codes.

The expected id format is `<store type>-<store number>-<till>-<serial>`, but any string can occur.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import INSTORE, OUTSTORE, ReportConfig

_TILL_AND_SERIAL_PATTERN = r"(?s)\A(.*)-([0-9]{1,18})\z"


def store_number() -> Column:
    """Extract the second field of the ticket id as a string, empty if the field is missing."""
    return F.split_part("ticket_id", F.lit("-"), F.lit(2))


def has_store_number() -> Column:
    return store_number().rlike(r"\A[0-9]+\z")


def has_serial() -> Column:
    return F.col("ticket_id").rlike(_TILL_AND_SERIAL_PATTERN)


def till() -> Column:
    """Extract the ticket id prefix that precedes the serial number."""
    return F.regexp_extract("ticket_id", _TILL_AND_SERIAL_PATTERN, 1)


def serial() -> Column:
    return F.substring_index("ticket_id", "-", -1).try_cast("bigint")


def channel(config: ReportConfig) -> Column:
    """Map the delivery code to its sales channel, returning null for unmapped codes."""
    code = F.col("delivery_code")
    return F.when(code.isin(list(config.instore_codes)), INSTORE).when(
        code.isin(list(config.outstore_codes)), OUTSTORE
    )
