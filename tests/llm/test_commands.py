"""CLI tests. All documents and pages are synthetic, including the password in one of them."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from skyledger.llm.cli import main
from skyledger.llm.queries import PACKING_TOKENIZER, SCORING_VOCABULARY
from skyledger.llm.vocabulary import vocabulary_path
from tests.llm.corpora import create_documents_df, pages, generate_text, collect_tuples

DOCS = [
    (1, generate_text(1, 100)),
    (2, generate_text(1, 100)),
    (3, "password=made-up-value"),
    (4, generate_text(4, 30)),
]
PAGES = [
    (1, "https://a.example/en/", generate_text(1, 50)),
    (2, "https://a.example/de/", generate_text(1, 50)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    create_documents_df(spark, DOCS).write.parquet(f"{folder}/docs")
    create_documents_df(spark, DOCS[3:], "item_id").write.parquet(f"{folder}/benchmark")
    pages(spark, PAGES).write.parquet(f"{folder}/pages")
    spark.sql(
        "FROM VALUES (1, 1), (3, 0) AS labels (doc_id, quality) SELECT *"
    ).write.parquet(f"{folder}/labels")
    return folder


@pytest.fixture
def run(spark, folder, tmp_path):
    def run_command(command: str, *options: str, table: str = "docs"):
        main([command, f"{folder}/{table}", f"{tmp_path}/{command}", *options], spark)
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


def test_document_cleaning_commands(run, folder):
    assert sorted(collect_tuples(run("filter"), "doc_id")) == [(1,), (2,), (4,)]
    assert sorted(collect_tuples(run("dedup"), "doc_id")) == [(1,), (3,), (4,)]
    assert sorted(
        collect_tuples(
            run("decontaminate", "--benchmark", f"{folder}/benchmark"), "doc_id"
        )
    ) == [(1,), (2,), (3,)]
    assert dict(collect_tuples(run("redact", "--mask", "?"), "doc_id", "text")) == dict(
        DOCS
    ) | {3: "password=?"}
    assert sorted(
        collect_tuples(run("cut-repeats").filter("length(kept) = 0"), "doc_id")
    ) == [(1,), (2,)]


def test_scoring_and_packing_commands(run, folder):
    predicted = dict(
        collect_tuples(
            run("classify", "--labels", f"{folder}/labels"), "doc_id", "predicted"
        )
    )
    assert (predicted[2], predicted[3]) == (1, 0)
    assert run("score", "--vocabulary", vocabulary_path(SCORING_VOCABULARY)).filter(
        "score < 0"
    ).count() == len(DOCS)
    packed_df = run(
        "pack", "--tokenizer", vocabulary_path(PACKING_TOKENIZER), "--end-id", "2"
    )
    assert [sorted(ids) for (ids,) in collect_tuples(packed_df, "doc_ids")] == [
        [1, 2, 3, 4]
    ]


def test_page_commands(spark, run, folder):
    verdicts_df = run(
        "judge-urls", "--block", "a.example", "--allow", "a.example/en/", table="pages"
    )
    assert sorted(collect_tuples(verdicts_df, "page_id", "verdict")) == [
        (1, "allow"),
        (2, "block"),
    ]
    main(["archive", f"{folder}/pages", f"{folder}/store"], spark)
    assert (
        collect_tuples(run("extract", "--where", "url LIKE '%/de/'", table="store"))
        == PAGES[1:]
    )


def test_indexes_existing_archives_in_place(spark, run, folder):
    archive_dir = f"{folder}/crawl/archives"
    main(["archive", f"{folder}/pages", f"{folder}/crawl"], spark)
    main(["index", archive_dir, f"{folder}/indexed"], spark)
    assert (
        sorted(
            collect_tuples(run("extract", "--archives", archive_dir, table="indexed"))
        )
        == PAGES
    )


def test_computes_ablations_from_stored_ledger(spark, run, folder):
    main(["ledger", f"{folder}/docs", f"{folder}/ledger"], spark)
    few_words_df = run("ablate", table="ledger").filter(
        "policy_version = 1 AND rule = 'few_words'"
    )
    assert collect_tuples(
        few_words_df, "kept_docs", "failing_docs", "regained_docs"
    ) == [(3, 1, 1)]


def test_fails_if_output_already_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["filter", f"{folder}/docs", f"{folder}/pages"], spark)
