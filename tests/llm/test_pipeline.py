"""Corpus pipeline tests. All documents are synthetic, including the password in one of them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.session import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
    collect_tuples,
)

BENCHMARK_ITEM = generate_text(99, 30)
ROWS = [
    (1, generate_text(1, 500)),
    (2, f"{generate_text(1, 500)} more"),
    (3, generate_text(3, 100).replace(" ", " | ")),
    (4, f"{generate_text(4, 100)} {BENCHMARK_ITEM}"),
    (5, f"{generate_text(5, 100)} password=made-up-value"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, ROWS).write.parquet(f"{folder}/documents.parquet")
    create_documents_df(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, folder):
    docs_df = create_documents_df(spark, ROWS + make_edge_case_rows()).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        stage_outputs.append(records(docs_df))

    retained_ids = [1, 5, 906, 907, 908, 908, None]
    ids_by_stage = [
        Counter(row["doc_id"] for row in rows if not row.get("piece"))
        for rows in stage_outputs
    ]
    assert ids_by_stage == [
        Counter(retained_ids + extra_ids)
        for extra_ids in ([2, 4, 907], [4], [], [], [])
    ]
    redacted_text = f"{generate_text(5, 100)} password=[REDACTED]"
    changed_rows = [
        (row["text"], row["n_chars"], row["row"])
        for row in stage_outputs[3]
        if row not in stage_outputs[0]
    ]
    assert changed_rows == [(redacted_text, len(redacted_text), "extra")]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, "")]], ids=["no rows", "no words"]
)
def test_each_stage_handles_empty_input_and_empty_documents(spark, folder, rows):
    counts = [
        len(records(stage(spark, create_documents_df(spark, rows), folder)))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 1, 2, 2, 2] if rows else [0] * 5)


def test_pipeline_packs_retained_documents(spark, folder):
    assert set(collect_tuples(corpus_pipeline.run(spark, folder), "doc_id")) == {
        (1,),
        (5,),
    }
