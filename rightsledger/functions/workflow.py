"""Expressions for manually entered statuses and classifications, and for routing items."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    trim,
    try_element_at,
)

from rightsledger.functions.text import null_if_empty, trim_to_null
from rightsledger.schema import (
    DELETED,
    DONE,
    KEY,
    NO_FACULTY,
    REVIEW_CLASSES,
    STATUS_ALIASES,
)


def faculty_bucket(faculty: Column | str = "faculty") -> Column:
    """Return the output bucket for a faculty's items. Null and empty faculties share a bucket."""
    return coalesce(null_if_empty(faculty), lit(NO_FACULTY))


def standard_status(status: Column | str = "workflow_status") -> Column:
    """Trim the status and map legacy aliases to current values. Unknown values pass through."""
    trimmed = trim_to_null(status)
    aliases = map_from_arrays(
        lit(list(STATUS_ALIASES)), lit(list(STATUS_ALIASES.values()))
    )
    return coalesce(try_element_at(aliases, trimmed), trimmed)


def is_done() -> Column:
    """Return whether a sheet row is marked as done. Never null."""
    return trim("workflow_status").eqNullSafe(DONE)


def is_answer() -> Column:
    """Return whether a sheet row is done and has a key and a valid classification. Never null."""
    has_valid_class = (
        trim("manual_classification").isin(*REVIEW_CLASSES).eqNullSafe(True)
    )
    return isnotnull(KEY) & is_done() & has_valid_class


def is_deleted() -> Column:
    """Return whether the item was deleted upstream. Never null."""
    return col("status").eqNullSafe(DELETED)
