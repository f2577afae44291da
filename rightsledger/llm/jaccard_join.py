"""Near-duplicate detection using the Jaccard similarity of word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from rightsledger.llm.documents import (
    KEY,
    restore_doc_id,
    select_rows_by_key,
    texts,
    join_texts,
    working_tables,
)
from rightsledger.llm.shingles import (
    count_private_tokens,
    profile_sets,
    token_set_column,
)
from rightsledger.llm.token_groups import (
    JaccardThreshold,
    find_candidate_groups,
    assign_groups,
    open_groups,
)
from rightsledger.operators.graphs import connected_components, relabel
from rightsledger.operators.keyed import lookup, semi_join
from rightsledger.runtime import Materializer, materialize

_DIGEST = ["owner", "check"]


def link_near_copies(
    docs: DataFrame, count_links: bool = False, **options
) -> DataFrame:
    """Link documents with similar shingle sets and label the connected components.

    Shingles are the distinct sequences of ``width`` words (default 5), with A-Z lowercased; a
    shorter text is a single shingle. Two sets are linked if their Jaccard similarity is at least
    ``threshold`` (default 0.75). Shingles are compared by 64-bit hash. The join is otherwise exact:
    every filter uses a proven bound, and nothing is sampled or capped.

    Returns each row's ``doc_id``, ``n_shingles``, and ``component_id``, the smallest id in its
    component. ``count_links`` adds ``n_links``, the number of other rows linked to it. This needs
    an all-pairs comparison within each near-duplicate cluster, which labelling alone avoids.

    Null, empty or blank text has no shingles and no links. Non-blank duplicate rows are linked to
    each other. See :mod:`documents` for the handling of null ids, extra columns and empty tables.
    """
    return _cluster_by_similarity(docs, count_links, **options).select(
        restore_doc_id("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        restore_doc_id("first.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Return the row with the smallest id in each :func:`link_near_copies` component, unchanged."""
    canonical_rows = _cluster_by_similarity(docs, False, **options).filter(
        "id = first.id AND variant = first.variant"
    )
    return select_rows_by_key(docs, canonical_rows.select(*KEY).distinct())


def _cluster_by_similarity(
    docs: DataFrame,
    count_links: bool,
    width: int = 5,
    threshold: float = 0.75,
    page_size: int = 1 << 14,
    bucket_size: int = 1 << 21,
) -> DataFrame:
    """Return each row's key, shingle set ``size``, and its component's smallest key, ``first``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    jaccard = JaccardThreshold(Fraction(threshold).limit_denominator(1_000_000))
    with working_tables(docs.sparkSession) as keep:
        profiles = keep(profile_sets(texts(docs), width))
        sets = keep(
            _find_candidate_sets(docs, profiles, jaccard, width, bucket_size, keep)
        )
        members = keep(assign_groups(sets, jaccard, keep))
        candidates = find_candidate_groups(members, jaccard, count_links, keep)
        if count_links:
            candidates = candidates.union(members.select("node", "group"))
        links = keep(open_groups(members, keep(candidates), jaccard, page_size))

        nodes = sets.select(*_DIGEST, "node").join(
            _label_components(members, links), "node"
        )
        if count_links:
            link_counts = links.groupBy("node").agg(F.sum("copies").alias("alike"))
            nodes = nodes.join(link_counts, "node")

        # If a set has no links to other sets, the rows that share it form their own component.
        label = expr(
            """CASE WHEN component IS NOT NULL THEN array(component)
                    WHEN size > 0 THEN array(owner, check) ELSE array(id, variant, 0) END"""
        )
        rows = keep(
            lookup(profiles.drop("sketch"), nodes, _DIGEST).withColumn("label", label)
        )
        components = rows.groupBy("label").agg(
            F.min(struct(*KEY)).alias("first"), count("*")
        )
        rows = lookup(
            rows, components.toDF("label", "first", "n_rows"), ["label"], "inner"
        )
        link_exprs = (
            ["if(size > 0, coalesce(alike, n_rows) - 1, 0) AS n_links"]
            if count_links
            else []
        )
        return materialize(rows.selectExpr(*KEY, "size", "first", *link_exprs))


def _find_candidate_sets(
    docs: DataFrame,
    profiles: DataFrame,
    jaccard: JaccardThreshold,
    width: int,
    bucket_size: int,
    keep: Materializer,
) -> DataFrame:
    """Return the distinct sets that share enough tokens with the corpus to possibly have a link.

    This prunes most documents before their tokens are materialized. Sets with fewer unshared tokens
    get a higher ``rank``, since they are more likely to be the source of their near duplicates.
    """
    total_tokens = profiles.agg(F.sum("size")).first()[0] or 0
    n_shared = col("size") - coalesce("n_private", lit(0))
    candidates = (
        profiles.filter("size > 0")
        .groupBy(*_DIGEST, "size", "sketch")
        .agg(F.min(struct(*KEY)).alias("first"), count("*").alias("copies"))
        .join(
            count_private_tokens(texts(docs), width, total_tokens, bucket_size),
            "owner",
            "left",
        )
        .filter(jaccard.within_reach(n_shared, col("size")))
        .withColumn(
            "rank", struct((n_shared / col("size")).alias("share"), "copies", "owner")
        )
        .select("first.*", *_DIGEST, "size", "copies", "sketch", "rank")
    )
    return (
        join_texts(docs, keep(candidates))
        .withColumn("tokens", token_set_column(col("text"), width))
        .withColumn("node", monotonically_increasing_id())
        .drop("text", *KEY)
    )


def _label_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``node`` a component by merging groups, which are already connected."""
    groups = members.select("node", "group")
    leaders = semi_join(groups, groups.selectExpr("group AS node"), ["node"])
    edges = leaders.union(links.select("group", "target")).toDF("a", "b")
    return relabel(groups, "group", connected_components(edges)).toDF(
        "node", "component"
    )
