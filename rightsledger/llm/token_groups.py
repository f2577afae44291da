"""Exact similarity self-join on token sets, using a token-group matrix.

Based on LES3 (Li, Yu and Koudas, 2021). Similar sets are grouped together. A query's overlap with
the union of a group is an upper bound on its overlap with any member, so a single comparison can
prune the whole group.

A DataFrame of sets has a unique ``node``, its ``tokens``, the token count ``size``, and ``copies``.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rightsledger.operators.keyed import lookup, semi_join
from rightsledger.runtime import Materializer


@dataclass(frozen=True)
class JaccardThreshold:
    """Inclusive Jaccard threshold, evaluated with integer arithmetic so that exact ties match."""

    threshold: Fraction

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return other_size <= self.largest_partner(overlap, size)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that matches one of ``size``, given their ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            call_function(
                "div", overlap.cast("long") * (numerator + denominator), lit(numerator)
            )
            - size
        )

    def within_reach(self, overlap: Column, size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold in the best case: a match with a subset."""
        return self.reached(overlap, size, overlap)

    def links(self, tokens: Column, other_tokens: Column) -> Column:
        overlap = F.size(array_intersect(tokens, other_tokens))
        return self.reached(overlap, F.size(tokens), F.size(other_tokens))


def assign_groups(
    token_sets: DataFrame, jaccard: JaccardThreshold, materializer: Materializer
) -> DataFrame:
    """Assign each set a ``group``, identified by its own node or that of a matching leader.

    For each ``sketch`` token, the highest-``rank`` set with that token in its sketch is a candidate
    leader. Each set joins the highest-ranked of its candidates that meets the threshold. A cluster
    of near-duplicates thus forms one connected group with only a few comparisons per set. Poor
    grouping never loses a match.
    """
    sketch_tokens = token_sets.select("node", "rank", explode("sketch").alias("token"))
    token_leaders = sketch_tokens.groupBy("token").agg(
        F.max(struct("rank", "node"))["node"].alias("leader")
    )
    candidates = lookup(sketch_tokens, token_leaders, ["token"], "inner").filter(
        "leader != node"
    )
    candidates = (
        candidates.select("node", "leader")
        .distinct()
        .join(token_sets.select("node", "tokens"), "node")
    )
    leaders = token_sets.selectExpr("node AS leader", "rank", "tokens AS others")
    followers = materializer(
        candidates.join(leaders, "leader")
        .filter(jaccard.links(col("tokens"), col("others")))
        .groupBy("node")
        .agg(max_by("leader", "rank").alias("group"))
    )
    assignments = token_sets.select("node").join(followers, "node", "left")
    assignments = assignments.withColumn("group", coalesce("group", "node"))
    follower_counts = followers.groupBy("group").agg(count("*").alias("followers"))
    assignments = lookup(assignments, follower_counts, ["group"]).fillna(0, "followers")
    return token_sets.select("node", "size", "copies", "tokens").join(
        assignments, "node"
    )


def find_candidate_groups(
    members: DataFrame,
    jaccard: JaccardThreshold,
    bidirectional: bool,
    materializer: Materializer,
) -> DataFrame:
    """For each ``node``, find the other groups (``target``) that may contain a matching set.

    Applies prefix filtering to the tokens that occur in multiple groups. With tokens ordered from
    rare to common, the overlap of two sets is bounded by either set's suffix length at their first
    common token. The matrix only needs entries whose suffix is long enough for a match, which
    excludes boilerplate. Unless ``bidirectional``, only the smaller of two groups probes the other.
    """
    member_tokens = members.select(
        "node", "group", "followers", "size", explode("tokens").alias("token")
    )
    shared_tokens = (
        member_tokens.groupBy("token")
        .agg(
            count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "token")
    )
    probes = materializer(
        lookup(member_tokens, materializer(shared_tokens), ["token"], "inner")
        .withColumn("left", suffix_length)
        .filter(jaccard.within_reach(col("left"), col("size")))
        .withColumn("reach", jaccard.largest_partner(col("left"), col("size")))
        .select(
            "token", "node", "size", "reach", struct("followers", "group").alias("own")
        )
    )
    matrix = probes.groupBy("token", col("own").alias("other")).agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    return (
        probes.join(matrix, "token")
        .filter(
            f"own {'!=' if bidirectional else '<'} other AND smallest <= reach AND size <= furthest"
        )
        .selectExpr("node", "other.group AS target")
        .distinct()
    )


def open_groups(
    members: DataFrame, candidates: DataFrame, jaccard: JaccardThreshold, page_size: int
) -> DataFrame:
    """Prune candidates by the target group's token union, then verify the rest against its members.

    Groups are split into pages of about ``page_size`` tokens, each with its own token union.
    Returns the matching candidates with their own ``group`` and the total ``copies`` they match.
    """
    targets = members.withColumnRenamed("group", "target")
    page_counts = targets.groupBy("target").agg(
        ceil(F.sum("size") / page_size).alias("pages")
    )
    page_members = collect_list(struct("tokens", "copies"))
    pages = (
        lookup(
            targets, semi_join(page_counts, candidates, ["target"]), ["target"], "inner"
        )
        .groupBy("target", pmod(xxhash64("node"), col("pages")))
        .agg(page_members.alias("sets"), F.min("size").alias("least"))
        .selectExpr(
            "target", "sets", "least", "array_distinct(flatten(sets.tokens)) AS `union`"
        )
    )
    tokens, size = col("tokens"), col("size")
    max_overlap = F.size(array_intersect("union", tokens))
    matched_copies = aggregate(
        F.filter("sets", lambda member: jaccard.links(tokens, member["tokens"])),
        lit(0).cast("long"),
        lambda acc, member: acc + member["copies"],
    )
    queries = candidates.join(members.select("node", "group", "size", "tokens"), "node")
    return (
        lookup(queries, pages, ["target"], "inner")
        .filter(jaccard.reached(max_overlap, size, col("least")))
        .groupBy("node", "group", "target")
        .agg(F.sum(matched_copies).alias("copies"))
        .filter("copies > 0")
    )
