"""Read the hand-edited JSON files that map departments to faculties.

Spark's JSON reader is too permissive here: it coerces numbers to strings and accepts single quotes
and trailing text. Each file is first validated against the grammar of a flat JSON object (RFC 8259).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    lit,
    regexp_extract_all,
)

from rightsledger.operators.keyed import last_per_key

JSON_WHITESPACE = r"[ \t\r\n]*+"
JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
JSON_VALUE = rf"(?:{JSON_STRING}|null)"
JSON_MEMBER = (
    rf"{JSON_STRING}{JSON_WHITESPACE}:{JSON_WHITESPACE}{JSON_VALUE}{JSON_WHITESPACE}"
)
FLAT_JSON_OBJECT_PATTERN = rf"^{JSON_WHITESPACE}\{{{JSON_WHITESPACE}(?:{JSON_MEMBER}(?:,{JSON_WHITESPACE}{JSON_MEMBER})*+)?\}}{JSON_WHITESPACE}\z"


def is_valid_mapping() -> Column:
    """Check whether ``body`` is a single JSON object whose values are all strings or null."""
    return col("body").rlike(FLAT_JSON_OBJECT_PATTERN)


def parse_mapping_entries(revisions_df: DataFrame) -> DataFrame:
    """Parse each valid revision into ``department`` and ``faculty`` pairs.

    For duplicate keys, the last value is kept. Keys and values are decoded as a single array to
    preserve their order and any duplicates.
    """
    tokens = array_join(regexp_extract_all("body", lit(JSON_VALUE), 0), ",")
    decoded_tokens = from_json(concat(lit("["), tokens, lit("]")), "array<string>")
    entries_df = (
        revisions_df.filter(is_valid_mapping())
        .select("revision_id", decoded_tokens.alias("tokens"))
        .selectExpr(
            "revision_id",
            """posexplode(zip_with(
                   filter(tokens, (token, i) -> i % 2 = 0),
                   filter(tokens, (token, i) -> i % 2 = 1),
                   (department, faculty) -> struct(department, faculty))) AS (place, member)""",
        )
        .select("revision_id", "place", "member.*")
    )
    return last_per_key(entries_df, ["revision_id", "department"], "place").drop(
        "place"
    )


def get_latest_valid_revision(revisions_df: DataFrame) -> int | None:
    valid_df = revisions_df.filter(is_valid_mapping())
    return valid_df.selectExpr(
        "max_by(revision_id, struct(saved_at, revision_id))"
    ).first()[0]


def read_mapping_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a mapping file, or a folder of them, as one revision per file."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS revision_id",
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS saved_at",
        r"regexp_replace(value, r'^\x{FEFF}', '') AS body",
    )
