"""The low-quality texts in this module are synthetic test data."""

from itertools import count, cycle

import corpus_pipeline
from rightsledger.llm.packing import assemble_sequences, split_into_pieces
from rightsledger.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_LENGTH
from rightsledger.runtime import materialize
from tests.llm.corpus import (
    collect_dicts,
    documents,
    create_df,
    generate_prose,
    random_words,
    with_clashing_columns,
)
from tests.support import values


def write_tables(spark, data_dir, rows, labels) -> str:
    docs_df = create_df(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, doc_id="int64", quality="int32").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [generate_prose(n, 120) for n in range(30)] + [generate_prose(30, 60_000)]
    texts += [
        " ".join(f"{word}$$$" for word in random_words(n, 90)) for n in range(3)
    ] + [None, ""]
    texts += [
        texts[0].replace(" ", "  "),
        texts[1].replace(texts[1].split()[50], "other"),
    ]
    rows = list(zip(count(), texts, cycle(["en", "de", None]), cycle(["src1", None])))
    rows += [rows[2], (None, generate_prose(31, 120), "en", "src1")]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n <= 30)) for n in range(33)]
    )

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = values(docs_df, "doc_id")
    assert ids_by_stage["quality_rules"] == [0, 1, 2, *range(2, 31), 36, 37, None]
    assert ids_by_stage["exact_dedup"] == [*range(31), 37, None]
    assert ids_by_stage["near_dedup"] == [*range(31), None]
    assert (
        set(ids_by_stage["best_fit_packing"])
        == set(ids_by_stage["source_mix"])
        <= set(ids_by_stage["near_dedup"])
    )


def test_pipeline_filters_and_packs_sample_corpus(spark, samples):
    packed_rows = collect_dicts(corpus_pipeline.run(spark, str(samples / "sf0.01")))
    doc_ids = [row["doc_id"] for row in packed_rows if row["piece"] == 0]
    assert 400 < len(doc_ids) == len(set(doc_ids)) < 700


def test_packing_stage_preserves_token_ids(spark):
    docs_df = documents(
        spark, [(n, generate_prose(n, size)) for n, size in enumerate([60, 200, 3000])]
    )
    packed_df = materialize(corpus_pipeline.best_fit_packing(spark, docs_df, ""))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    actual = {
        (p["doc_id"], p["piece"]): sequences[p["sequence_id"]][4 * p["offset"] :][
            : 4 * p["length"]
        ]
        for p in collect_dicts(packed_df)
    }
    pieces = collect_dicts(
        split_into_pieces(docs_df, PACKING_TOKENIZER, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    )
    assert len(pieces) > 3 and actual == {
        (p["doc_id"], p["piece"]): p["ids"] for p in pieces
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])))
        == []
    )
