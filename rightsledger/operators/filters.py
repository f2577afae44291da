"""Row filters. Predicates on literal values are pushed down to the Parquet scan."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, startswith

from rightsledger.functions.periods import labels_between
from rightsledger.functions.text import quoted
from rightsledger.operators.columns import require_columns
from rightsledger.schema import CENTRAL_SHEET, LONG_EXCERPT

Terms = Mapping[str, object] | Iterable[tuple[str, object]]


def filter_by_periods(df: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Keep rows whose period exactly matches one of ``labels``."""
    return df.filter(col("period").isin(list(labels)))


def filter_by_period_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows in an inclusive range of blocks, or in a semester or year implied by that range."""
    return filter_by_periods(df, labels_between(start, end))


def filter_by_review_scope(
    df: DataFrame, year: Column, classification: str = LONG_EXCERPT
) -> DataFrame:
    """Keep rows with the given ``classification`` whose period is in the academic ``year``."""
    in_year = startswith("period", concat(year.cast("string"), lit("-")))
    return df.filter(in_year & (col("classification") == classification))


def filter_by_faculty(items: DataFrame, faculty: str | None) -> DataFrame:
    """Keep one faculty's items. ``None`` matches a null faculty, and ``all`` matches every item."""
    if faculty == CENTRAL_SHEET:
        return items
    return items.filter(col("faculty").eqNullSafe(faculty))


def search(df: DataFrame, terms: Terms = ()) -> DataFrame:
    """Keep rows that match every ``column = value`` term. Null never matches."""
    pairs = list(terms.items() if isinstance(terms, Mapping) else terms)
    require_columns(df, [name for name, _ in pairs])
    for name, value in pairs:
        df = df.filter(col(quoted(name)) == lit(value))
    return df
