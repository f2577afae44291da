"""Academic periods such as ``2024-1A``: a year that starts in September, a dash and a suffix."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    concat_ws,
    flatten,
    lit,
    sequence,
    to_date,
    transform,
)

# The teaching blocks of a year, in order.
BLOCKS = ("1A", "1B", "2A", "2B", "3")

# Rules of the form (suffix, first block, last block): a range includes a year's suffix if it covers
# both blocks in that year. The summer block is included with 2B as well as on its own.
COVERAGE = (
    ("1A", "1A", "1A"),
    ("1B", "1B", "1B"),
    ("2A", "2A", "2A"),
    ("2B", "2B", "2B"),
    ("3", "3", "3"),
    ("3", "2B", "2B"),
    ("SEM1", "1B", "1B"),
    ("SEM2", "2B", "2B"),
    ("JAAR", "1B", "2B"),
)
SUFFIXES = tuple(dict.fromkeys(suffix for suffix, _, _ in COVERAGE))

# Block periods sort lexicographically in chronological order.
BLOCK_PERIOD = rf"[1-9][0-9]{{3}}-(?:{'|'.join(BLOCKS)})"
ANY_PERIOD = rf"[0-9]{{4}}-(?:{'|'.join(SUFFIXES)})"


def is_period(text: Column) -> Column:
    return text.rlike(rf"^{ANY_PERIOD}\z")


def is_block_period(text: Column) -> Column:
    return text.rlike(rf"^{BLOCK_PERIOD}\z")


def academic_year(time: Column | str) -> Column:
    """Return the start year of the academic year that contains ``time``."""
    return F.year(add_months(to_date(time), -8))


def year_labels(year: Column | str) -> Column:
    """Return all eight period labels for a year."""
    return transform(lit(list(SUFFIXES)), lambda suffix: concat_ws("-", year, suffix))


def labels_between(start: str, end: str) -> list[str]:
    """Return the labels covered by an inclusive range of block periods."""
    for bound in (start, end):
        if not re.fullmatch(BLOCK_PERIOD, bound):
            raise ValueError(
                f"{bound!r} is not a year and one of the blocks {', '.join(BLOCKS)}."
            )
    return sorted(
        {
            f"{year}-{suffix}"
            for year in range(int(start[:4]), int(end[:4]) + 1)
            for suffix, first, last in COVERAGE
            if start <= f"{year}-{first}" and f"{year}-{last}" <= end
        }
    )


def range_labels(start: Column, end: Column) -> Column:
    """Return the labels covered by each row's range, as in :func:`labels_between`."""

    def get_covered_labels(year: Column) -> Column:
        def label(suffix: Column) -> Column:
            return concat_ws("-", year, suffix)

        rules = lit([list(rule) for rule in COVERAGE])
        matched = F.filter(
            rules, lambda rule: (start <= label(rule[1])) & (label(rule[2]) <= end)
        )
        return transform(matched, lambda rule: label(rule[0]))

    years = sequence(start.substr(1, 4).cast("int"), end.substr(1, 4).cast("int"))
    return array_distinct(flatten(transform(years, get_covered_labels)))
