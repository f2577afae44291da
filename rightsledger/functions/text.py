"""Expressions that span many columns.

They are built as SQL strings, which Spark parses in one call regardless of the column count.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, lit, nullif, trim, when


def quoted(name: str) -> str:
    """Quote a column name for SQL. Normalized headers can contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_text_sql(expr: str) -> str:
    """Build SQL that casts an expression to string, mapping null to the empty string."""
    return f"coalesce(cast({expr} AS string), '')"


def to_struct(columns: Iterable[str]) -> Column:
    """Combine columns into a struct. Struct comparison is field by field and null-safe."""
    return F.expr(f"struct({', '.join(map(quoted, columns))})")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*[when(cond, label) for label, cond in conditions.items()])
    )


def diff_field_names(old: str, new: str, fields: Iterable[str]) -> Column:
    """Return an array naming the fields that differ between the structs ``old`` and ``new``."""
    diff_exprs = (
        f"if({old}.{quoted(n)} <=> {new}.{quoted(n)}, NULL, {n!r})" for n in fields
    )
    return F.expr(f"array_compact(array({', '.join(diff_exprs)}))")


def diff_field_values(old: str, new: str, fields: Iterable[str]) -> Column:
    """Like :func:`diff_field_names`, but as string ``(column_name, old_value, new_value)``."""
    diff_exprs = (
        f"if({old}.{quoted(name)} <=> {new}.{quoted(name)}, NULL, named_struct("
        f"'column_name', {name!r}, "
        f"'old_value', cast({old}.{quoted(name)} AS string), "
        f"'new_value', cast({new}.{quoted(name)} AS string)))"
        for name in fields
    )
    return F.expr(f"array_compact(array({', '.join(diff_exprs)}))")


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return null_if_empty(trim(text))
