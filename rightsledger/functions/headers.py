"""Normalize raw export headers to column names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace

# Replacements for special characters in headers. Nothing is trimmed or collapsed.
HEADER_SUBSTITUTIONS = {" ": "_", "#": "count_", "*": "x"}


def column_name(header: str) -> str:
    """``Pages * Students`` gives ``pages_x_students``."""
    return header.translate(str.maketrans(HEADER_SUBSTITUTIONS)).lower()


def column_name_of(header: Column | str) -> Column:
    """Normalize a column of headers in the same way as :func:`column_name`."""
    for character, replacement in HEADER_SUBSTITUTIONS.items():
        header = replace(header, lit(character), lit(replacement))
    return lower(header)
