"""Parse and format the dates used in sheets and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc, when

ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def format_iso_date(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return to_date(date).cast("string")


def parse_iso(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, or return null. A plain cast accepts looser formats."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")
