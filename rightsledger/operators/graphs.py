"""Graph traversal to any depth in O(log depth) iterations.

Each iteration is checkpointed to shared storage to truncate lineage and survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rightsledger.operators.columns import union_by_name
from rightsledger.operators.keyed import lookup
from rightsledger.runtime import Materializer, materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given undirected edges ``(a, b)``.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its neighbor with the smallest hash, which removes a constant fraction of the nodes for any
    topology. The edge set shrinks too, so the total cost is a small multiple of the first iteration.
    """
    with scratch(edges.sparkSession) as materializer:
        contractions = []
        edges = materializer(_normalize_edges(edges))
        for seed in count():
            if edges.isEmpty():
                break
            representatives = (
                edges.selectExpr(
                    "stack(4, a, a, a, b, b, b, b, a) AS (node, neighbour)"
                )
                .groupBy("node")
                .agg(
                    expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component")
                )
            )
            contractions.append(representatives)
            edges = materializer(
                _normalize_edges(
                    relabel(relabel(edges, "a", representatives), "b", representatives)
                )
            )

        labels = edges.selectExpr("a AS node", "b AS component").limit(0)
        for representatives in reversed(contractions):
            labels = relabel(representatives, "component", labels)
        return materialize(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    joined = lookup(
        df, labels.selectExpr(f"node AS {column}", "component AS _label"), [column]
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def follow_links(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Traverse links from every row, where ``link_col`` references the unique ``node_col``.

    Adds the ``path`` of visited nodes, nearest first, and the termination reason ``ending``:
    ``complete`` for a null link, ``broken`` for a dangling link, or ``cycle`` for a revisited node.

    Uses pointer doubling: each active path appends the full path of the row it has reached, so its
    length doubles with each iteration. Finished paths are not rewritten.
    """
    with scratch(df.sparkSession) as materializer:
        return materialize(_traverse_links(df, node_col, link_col, materializer))


def _traverse_links(
    df: DataFrame, node_col: str, link_col: str, materializer: Materializer
) -> DataFrame:
    paths = df.selectExpr(
        "*",
        f"slice(array({node_col}), 1, 0) AS path",
        f"{link_col} AS next_node",
        f"if({link_col} IS NULL, 'complete', NULL) AS ending",
    )
    finished_paths = []
    while not (active_paths := paths.filter("ending IS NULL")).isEmpty():
        successor_paths = union_by_name(paths, *finished_paths).selectExpr(
            f"{node_col} AS next_node", "struct(path, next_node, ending) AS onward"
        )
        finished_paths.append(paths.filter("ending IS NOT NULL"))
        full_path_sql = (
            f"concat(array({node_col}), path, array(next_node), onward.path)"
        )
        extended_paths = (
            active_paths.join(successor_paths, "next_node", "left")
            .selectExpr(
                "*",
                f"size({full_path_sql}) AS steps",
                f"array_distinct({full_path_sql}) AS visited",
            )
            .selectExpr(
                *df.columns,
                "if(onward IS NULL, path, slice(visited, 2, steps)) AS path",
                "onward.next_node",
                """CASE WHEN onward IS NULL THEN 'broken'
                        WHEN size(visited) < steps THEN 'cycle'
                        ELSE onward.ending END AS ending""",
            )
        )
        paths = materializer(extended_paths)
    return union_by_name(paths, *finished_paths).drop("next_node")
