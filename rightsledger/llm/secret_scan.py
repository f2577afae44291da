"""Incrementally scan all file versions for secrets, running each rule once per distinct text."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    inline,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rightsledger.llm.documents import (
    metadata_hash,
    unnest_rows,
    text_or_empty,
    working_tables,
)
from rightsledger.operators.keyed import lookup
from rightsledger.runtime import generate_run_path
from rightsledger.storage import Storage, escape_glob

LEDGER_SCHEMA = (
    "blob string, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is reported as a finding if its capture
    ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of all the rule's fields, so that editing the rule triggers a rescan."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of PEM keys, JSON web tokens, HTTP credentials and prefixed API tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
    Rule(
        "prefixed_token", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_)[\w-]{20,}"
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, ledger_dir: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``blob`` and ``findings`` to rows with a ``text`` column, such as a file's versions.

    ``blob`` is the text's SHA-256. The Parquet table in ``ledger_dir`` records the result for each
    (blob, rule version) pair, even if there were no findings. A run scans and appends only the
    missing pairs, so later runs process only new content and edited rules. Without ``ledger_dir``,
    a new ledger is created in the shared folder.

    ``findings`` lists (``kind``, ``start``, ``end``) sorted by start, then by position in
    ``rules``. Offsets are in code points, with the end exclusive. All rows are returned, including
    duplicates. Null text is treated as empty and has no findings. Other columns may hold any value,
    including null; those that share a name with an output column are overwritten. Empty input
    produces an empty result.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    spark, rules = docs.sparkSession, list(dict.fromkeys(rules))
    ledger_dir = ledger_dir or generate_run_path(spark)
    Storage(spark).make_folder(ledger_dir)
    rule_versions = lit([rule.version for rule in rules])
    blob_hash = sha2(text_or_empty(), 256).alias("blob")

    def read_ledger() -> DataFrame:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(escape_glob(ledger_dir))
        return ledger.filter(array_contains(rule_versions, col("rule_version")))

    # Fetch each blob's text from one representative row so common blobs don't become hot keys.
    row_key = metadata_hash(docs).alias("holder")
    keyed_texts = docs.select(blob_hash, row_key, text_or_empty().alias("text"))
    scanned = (
        read_ledger().groupBy("blob").agg(collect_set("rule_version").alias("seen"))
    )
    with working_tables(spark) as materialize_temp:
        pending = materialize_temp(
            keyed_texts.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
            .withColumn(
                "unseen", coalesce(array_except(rule_versions, "seen"), rule_versions)
            )
            .filter("size(unseen) > 0")
            .drop("seen")
        )
        if not pending.isEmpty():
            scan_results = _scan(
                lookup(keyed_texts, pending, ["blob", "holder"], "inner"), rules
            )
            _build_ledger_entries(pending, scan_results).write.mode("append").parquet(
                ledger_dir
            )

    rows = docs.select(struct("*").alias("row"), blob_hash)
    findings = _aggregate_findings(read_ledger(), rules)
    empty_array = array().cast(findings.schema["findings"].dataType)
    return unnest_rows(
        lookup(rows, findings, ["blob"]),
        blob=col("blob"),
        findings=coalesce("findings", empty_array),
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's ``unseen`` rules and return spans by rule version for blobs with findings."""
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    span = struct((col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("blob", inline(array(*map(_match_lengths, rules))))
        .select("blob", "rule_version", posexplode("matches").alias("number", "match"))
        .select("blob", "rule_version", "number", "match.*")
        .distinct()
        .withColumn("end", F.sum(col("skipped") + col("length")).over(match_window))
        .filter("counts")
        .groupBy("blob", "rule_version")
        .agg(collect_list(span).alias("spans"))
        .groupBy("blob")
        .agg(
            map_from_entries(collect_list(struct("rule_version", "spans"))).alias(
                "found"
            )
        )
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap, whose running sum gives offsets."""

    def measure_match(match: Column) -> Column:
        return struct(
            length(match["0"]).alias("skipped"),
            length(match["1"]).alias("length"),
            (length(match["2"]) >= rule.min_length).alias("counts"),
        )

    match_parts = arrays_zip(
        split("text", rule.pattern),
        regexp_extract_all("text", lit(rule.pattern), 0),
        regexp_extract_all("text", lit(rule.pattern), rule.group),
    )
    needs_scan = array_contains("unseen", rule.version) & col("text").rlike(
        rule.pattern
    )
    matches = when(needs_scan, transform(match_parts, measure_match))
    return struct(lit(rule.version).alias("rule_version"), matches.alias("matches"))


def _build_ledger_entries(pending: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Build one self-contained row per scanned (blob, rule version), so partial writes are safe."""
    return (
        pending.join(scan_results, "blob", "left")
        .select("blob", "found", explode("unseen").alias("rule_version"))
        .selectExpr(
            "blob", "rule_version", "coalesce(found[rule_version], array()) AS spans"
        )
    )


def _aggregate_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_idx = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    kind = element_at(lit([rule.kind for rule in rules]), rule_idx.cast("int"))
    finding = struct(kind.alias("kind"), "start", "end").alias("finding")
    sorted_findings = sort_array(collect_set(struct("start", rule_idx, finding)))
    spans = ledger.select("blob", "rule_version", inline("spans"))
    return spans.groupBy("blob").agg(sorted_findings["finding"].alias("findings"))
