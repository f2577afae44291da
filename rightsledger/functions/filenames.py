"""Column expressions for parsing and building paths and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    endswith,
    lit,
    regexp_extract,
    replace,
    substring_index,
    to_date,
    try_url_decode,
    url_encode,
    when,
)

from rightsledger.functions.dates import format_iso_date, parse_iso

CSV_SUFFIX = ".csv"
WORKBOOK_SUFFIX = ".xlsx"

# File name of the upstream tool's dated exports: export_DD_MM_YYYY.xlsx.
DATED_EXPORT_NAME = r"^export_([0-9]{2})_([0-9]{2})_([0-9]{4})\.xlsx\z"

# Characters that some file systems forbid, Spark glob characters, and hidden-file prefixes.
UNSAFE_IN_PATH = r'[/\\:*?"<>|\[\]{}%\p{Cntrl}]|^[._]'


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def extension(name: Column | str) -> Column:
    """Return the text after the last dot, preserving case, or an empty string if there is none."""
    return regexp_extract(name, r"\.([^.]*)\z", 1)


def is_csv(path: Column | str) -> Column:
    return endswith(path, lit(CSV_SUFFIX))


def is_workbook(path: Column | str) -> Column:
    return endswith(path, lit(WORKBOOK_SUFFIX))


def date_in_name(name: Column | str) -> Column:
    """Parse the date from a dated export name. Return null for other names and invalid dates."""
    day, month, year = (
        regexp_extract(name, DATED_EXPORT_NAME, group) for group in (1, 2, 3)
    )
    return parse_iso(concat_ws("-", year, month, day))


def export_date(name: Column | str, file_timestamp: Column | str) -> Column:
    """Return the export date from the file name, falling back to the file's timestamp."""
    return coalesce(date_in_name(name), to_date(file_timestamp))


def dated_stem(owner: Column | str, date: Column | str) -> Column:
    """Build ``<owner>_YYYY-MM-DD``, a sheet's file name without collision suffix or extension."""
    return concat_ws("_", owner, format_iso_date(date))


def numbered_name(stem: Column | str, number: Column) -> Column:
    """Build ``<stem>.xlsx`` for number 0, then ``<stem>_1.xlsx`` and so on."""
    return concat(concat_ws("_", stem, when(number > 0, number)), lit(WORKBOOK_SUFFIX))


def path_safe(text: Column) -> Column:
    """Escape user input as a single, non-hidden path segment that is safe from path traversal.

    Safe names are unchanged. Others are URL-encoded, so the original can be recovered.
    """
    encoded = url_encode(text)
    for character in "*._":
        encoded = replace(encoded, lit(character), lit(f"%{ord(character):X}"))
    return when(text.rlike(UNSAFE_IN_PATH), encoded).otherwise(text)


def from_path_safe(segment: Column) -> Column:
    """Decode a path segment produced by :func:`path_safe`."""
    return coalesce(when(segment.contains("%"), try_url_decode(segment)), segment)
