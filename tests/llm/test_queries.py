import duckdb
import pytest

from rightsledger.llm import queries
from tests.llm.corpus import collect_dicts
from tests.support import to_multiset


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.jaccard_join, queries.JACCARD_JOIN_SQL),
    ],
    ids=["exact_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, samples, query, statement):
    data_dir = samples / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    expected = connection.sql(statement)
    actual_df = query(spark, str(data_dir))
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def test_source_mix_matches_configured_weights(spark, samples):
    sampled_rows = collect_dicts(queries.source_mix(spark, str(samples / "sf0.1")))
    total_tokens = sum(row["n_tokens"] for row in sampled_rows)
    expected_shares = [
        ("domain", "web", 0.45),
        ("domain", "news", 0.15),
        ("lang", "es", 0.14),
    ]
    for column, value, share in expected_shares:
        group_tokens = sum(
            row["n_tokens"] for row in sampled_rows if row[column] == value
        )
        assert group_tokens / total_tokens == pytest.approx(share, abs=0.01)
