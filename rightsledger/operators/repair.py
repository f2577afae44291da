"""Conservative repairs for data entry errors in review sheets.

A value is repaired only if the correction is unambiguous. Each operator adds a *finding* per
invalid value: the column, the old and new values, and the ``method`` used to repair it or the
reason it was rejected.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    expr,
    get,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.keyed import lookup, bloom_prefilter
from rightsledger.runtime import Materializer, materialize
from rightsledger.schema import (
    DONE,
    ENTRY_COLUMNS,
    IN_PROGRESS,
    KEY,
    REVIEW_CLASSES,
    STATUS_ALIASES,
    STATUSES,
    TODO,
)

# Dutch aliases that reviewers enter for statuses.
DUTCH_STATUSES = {"te doen": TODO, "klaar": DONE, "gereed": DONE, "bezig": IN_PROGRESS}
STATUS_SPELLINGS = (
    {status: status for status in STATUSES} | STATUS_ALIASES | DUTCH_STATUSES
)
CLASS_SPELLINGS = {name: name for name in REVIEW_CLASSES}
HEADER_SPELLINGS = {name: name for name in ENTRY_COLUMNS}

# Fuzzy matching allows one edit per this many letters. That allows no edits in "Done", which is
# only one edit away from "None".
LETTERS_PER_TYPO = 6

DESCRIPTION_COLUMNS = ("title", "owner", "course_name")
FINDING_FIELDS = ("column_name", "old_value", "new_value", "outcome", "method")


def fuzzy_match(text: Column, spellings: Mapping[str, str]) -> Column:
    """Map ``text`` to its canonical value, ignoring case, whitespace, punctuation and minor typos.

    Returns null if there is no match, if the match is ambiguous, or if the text contains a question
    mark, which signals uncertainty.
    """
    candidates = [
        [re.sub(r"[\W_]", "", alias.lower()), canonical]
        for alias, canonical in spellings.items()
    ]

    def find_unique_match(value: Column) -> Column:
        def is_match(candidate: Column) -> Column:
            return levenshtein(value, candidate[0]) * LETTERS_PER_TYPO <= length(
                candidate[0]
            )

        matches = transform(
            F.filter(lit(candidates), is_match), lambda candidate: candidate[1]
        )
        return when(size(array_distinct(matches)) == 1, matches[0])

    # Wrap the text in a one-element array so it is normalized once instead of once per spelling.
    normalized = array(regexp_replace(lower(text), r"[^\p{L}\p{N}]", ""))
    is_exact = text.isNull() | trim(text).isin(*set(spellings.values()))
    return when(is_exact, trim(text)).when(
        ~text.contains("?"), transform(normalized, find_unique_match)[0]
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Return a finding per ``file_id`` for each entry column missing or duplicated in ``headers``.

    A missing column is matched to an unrecognized header by spelling or, if the sheet's other
    columns are in standard order, by position.
    """
    expected = lit(list(ENTRY_COLUMNS))
    invalid_columns = files.select(
        "file_id",
        "headers",
        expected.alias("standard"),
        posexplode(expected).alias("at", "name"),
    ).filter("size(filter(headers, header -> header = name)) != 1")
    unknown_headers = array_except(array_compact("headers"), "standard")
    fuzzy_matches = F.filter(
        unknown_headers,
        lambda header: fuzzy_match(header, HEADER_SPELLINGS) == col("name"),
    )
    is_standard_order = expr(
        """forall(zip_with(headers, standard, (header, expected) ->
               header <=> expected OR array_contains(standard, header) IS NOT TRUE), ok -> ok)"""
    )
    actual_header = get("headers", col("at"))
    is_positional_match = (
        array_contains(unknown_headers, actual_header)
        & fuzzy_match(actual_header, HEADER_SPELLINGS).isNull()
    )
    match = (
        when(
            expr("array_contains(headers, name)"),
            _header_match(None, "repeated_header"),
        )
        .when(
            size(fuzzy_matches) == 1, _header_match(fuzzy_matches[0], "header_spelling")
        )
        .when(
            is_standard_order & is_positional_match,
            _header_match(actual_header, "header_position"),
        )
        .otherwise(_header_match(None, "missing_header"))
    )
    return invalid_columns.withColumn("match", match).selectExpr(
        "file_id",
        "name AS column_name",
        "match.header AS old_value",
        "if(match.header IS NULL, NULL, name) AS new_value",
        "if(match.header IS NULL, 'rejected', 'repaired') AS outcome",
        "match.method",
    )


def _header_match(header: Column | None, method: str) -> Column:
    return struct(
        lit(header).cast("string").alias("header"), lit(method).alias("method")
    )


def restore_columns(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Restore renamed columns from ``other_columns`` and drop files with an unrepairable header."""
    file_repairs = findings.groupBy("file_id").agg(
        expr(
            "map_from_entries(collect_list(struct(column_name, old_value))) AS renamed"
        ),
        expr("bool_or(outcome = 'rejected') AS is_lost"),
    )
    restored = {
        name: expr(f"coalesce({name}, other_columns[renamed['{name}']])")
        for name in ENTRY_COLUMNS
        if name != KEY
    }
    fallback_id = f"other_columns[renamed['{KEY}']]"
    restored["id_text"] = expr(f"coalesce(id_text, {fallback_id})")
    restored[KEY] = expr(f"coalesce({KEY}, try_cast({fallback_id} AS bigint))")
    return (
        lookup(rows, file_repairs, ["file_id"])
        .filter("is_lost IS NOT TRUE")
        .withColumns(restored)
        .drop("renamed", "is_lost", "other_columns")
    )


def build_item_lookup(*tables: DataFrame) -> DataFrame:
    """Return each item's distinct combinations of URL and description.

    Callers should materialize the result because it is read several times.
    """
    return drop_null_keys(
        union_by_name(
            *[table.select(KEY, "url", *DESCRIPTION_COLUMNS) for table in tables]
        )
    ).distinct()


def repair_ids(
    rows: DataFrame, item_lookup: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Recover missing and mistyped ids using :func:`build_item_lookup`, and add ``id_finding``.

    A URL unique to one item fills in a missing id. It overrides an entered id only if that id
    appears in no export, or if the row's title also matches the URL's item. Without a URL match, a
    missing or unknown id is resolved by a unique match on title, owner and course, or is rejected.

    An id confirmed by its URL never changes, so only unconfirmed rows go through further lookups.
    """
    rows = materializer(
        lookup(rows, _build_unique_lookup(item_lookup, ["url"], "by_url"), ["url"])
    )
    is_confirmed = (col(KEY) == col("by_url")).eqNullSafe(True)
    unconfirmed = materializer(rows.filter(~is_confirmed))
    known_ids = (
        bloom_prefilter(item_lookup, unconfirmed, [KEY])
        .selectExpr(KEY, "true AS is_known")
        .distinct()
    )
    enriched = lookup(unconfirmed, known_ids, [KEY])
    match_rules = {"by_url_and_title": ("url", "title"), "by_text": DESCRIPTION_COLUMNS}
    for name, join_keys in match_rules.items():
        candidates = bloom_prefilter(item_lookup, unconfirmed, join_keys)
        enriched = lookup(
            enriched, _build_unique_lookup(candidates, join_keys, name), join_keys
        )
    rows = union_by_name(rows.filter(is_confirmed), enriched)

    entered_id = col(KEY)
    id_from_url = when(isnull("is_known"), col("by_url")).otherwise(
        col("by_url_and_title")
    )
    resolved_id = coalesce(id_from_url, when(col("is_known"), entered_id), "by_text")
    method = when(id_from_url.isNotNull(), "url").when(
        resolved_id.isNotNull(), "description"
    )
    finding = _finding(
        KEY, col("id_text"), resolved_id, coalesce(method, lit("no_matching_item"))
    )
    is_valid = (entered_id == resolved_id).eqNullSafe(True)
    return rows.withColumns(
        {"id_finding": when(~is_valid, finding), KEY: resolved_id}
    ).drop("by_url", *match_rules, "is_known")


def _build_unique_lookup(
    item_lookup: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the values of ``columns`` that are unique to one item, with its id as ``output_col``."""
    id_ranges = item_lookup.groupBy(*columns).agg(
        F.min(KEY).alias(output_col), F.max(KEY).alias("last_id")
    )
    return id_ranges.filter(f"{output_col} = last_id").drop("last_id")


def repair_choices(rows: DataFrame) -> DataFrame:
    """Normalize statuses and classes, and add ``status_finding`` and ``class_finding``.

    A blank status defaults to ``ToDo`` only if the class is also blank; otherwise it is ambiguous.
    """
    raw_status = col("workflow_status")
    raw_class = col("manual_classification")
    is_class_blank = _is_blank(raw_class)
    rows = rows.withColumns(
        {
            "meant_status": when(
                _is_blank(raw_status) & is_class_blank, TODO
            ).otherwise(fuzzy_match(raw_status, STATUS_SPELLINGS)),
            "meant_class": fuzzy_match(raw_class, CLASS_SPELLINGS),
        }
    )
    new_status = col("meant_status")
    new_class = col("meant_class")
    status_method = (
        when(new_status.isNull(), "unknown_status")
        .when(_is_blank(raw_status), "default")
        .otherwise("spelling")
    )
    class_method = (
        when(is_class_blank, "missing_class")
        .when(new_class.isNull(), "unknown_class")
        .otherwise("spelling")
    )
    is_status_invalid = ~(raw_status == new_status).eqNullSafe(True)
    is_class_invalid = when(is_class_blank, new_status == DONE).otherwise(
        ~raw_class.eqNullSafe(new_class)
    )
    return rows.withColumns(
        {
            "status_finding": when(
                is_status_invalid,
                _finding("workflow_status", raw_status, new_status, status_method),
            ),
            "class_finding": when(
                is_class_invalid,
                _finding("manual_classification", raw_class, new_class, class_method),
            ),
            "workflow_status": coalesce(new_status, raw_status),
            "manual_classification": when(
                ~is_class_blank, coalesce(new_class, raw_class)
            ),
        }
    ).drop("meant_status", "meant_class")


def repair_rows(
    rows: DataFrame, item_lookup: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Apply all row-level repairs and add the ``findings`` and ``is_usable`` columns."""
    finding_columns = ("id_finding", "status_finding", "class_finding")
    return (
        repair_choices(repair_ids(rows, item_lookup, materializer))
        .withColumn("findings", array_compact(array(*finding_columns)))
        .withColumn(
            "is_usable", expr("forall(findings, found -> found.outcome = 'repaired')")
        )
        .drop(*finding_columns)
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^[\s\p{Z}]*\z")


def _finding(
    column_name: str, old_value: Column, new_value: Column, method: Column
) -> Column:
    outcome = when(new_value.isNull(), "rejected").otherwise("repaired")
    values = (lit(column_name), old_value, new_value.cast("string"), outcome, method)
    return struct(*[value.alias(name) for name, value in zip(FINDING_FIELDS, values)])
