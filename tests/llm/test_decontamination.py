"""Decontamination tests. Synthetic benchmark items are deliberately corrupted, then injected into documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.arrays import SpanHasher
from skyledger.llm.decontamination import (
    MatchConfig,
    build_index,
    drop_contaminated,
    find_contamination,
    hash_words,
)
from skyledger.llm.edit_search import EditIndex
from skyledger.llm.queries import benchmark_quotes
from skyledger.session import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
    sample_rows,
    collect_tuples,
)


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def edit_distance(item: list[str], text: list[str], anywhere: bool) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_removed] = [
            f"typo{rng.randrange(99)}"
        ] * num_added
    return " ".join(words)


@pytest.mark.parametrize(("share", "target"), [(0.2, 0.95), (0.3, 0.99)])
def test_recall_and_distances_against_brute_force(share, target):
    rng = random.Random(5)
    items = [
        tokenize_words(generate_text(seed, rng.randint(10, 70))) for seed in range(60)
    ]
    injected_items = [rng.randrange(len(items)) for _ in range(400)]
    quotes = [
        apply_random_edits(items[item], int(len(items[item]) * share), rng)
        for item in injected_items
    ]
    texts = [
        f"{generate_text(1000 + i, 20)} {quote} {generate_text(2000 + i, 20)}"
        for i, quote in enumerate(quotes)
    ]
    index = build_index(
        hash_words(pa.array(map(" ".join, items)), SpanHasher()),
        MatchConfig(share, target),
    )
    matches = index.search(hash_words(pa.array(texts), SpanHasher()))

    assert len(matches.text) >= (target - 0.03) * len(texts)
    for text, item, distance, start, end in zip(*matches):
        words = tokenize_words(texts[text])
        assert item == injected_items[text]
        assert (
            distance
            == edit_distance(items[item], words, anywhere=True)
            <= share * len(items[item])
        )
        assert distance == edit_distance(items[item], words[start:end], anywhere=False)


def test_finds_all_exact_matches_without_crossing_document_boundaries():
    items = [generate_text(seed, 5 + seed % 7) for seed in range(300)] + [
        generate_text(0, 900),
        "so so so so so so",
    ]
    index = build_index(
        hash_words(pa.array(items), SpanHasher()), MatchConfig(max_edit_share=0)
    )
    matches = index.search(hash_words(pa.array(items), SpanHasher()))
    assert set(zip(matches.text, matches.item)) >= {(i, i) for i in range(len(items))}
    assert not len(
        index.search(
            hash_words(pa.array(["so so so", "so so so", ""]), SpanHasher())
        ).text
    )


def test_handles_edge_cases_in_both_inputs_with_multi_block_benchmark(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    benchmark_df = create_documents_df(
        spark,
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")],
        "item_id",
    )
    contaminated_rows = [
        (1, f"{generate_text(3, 40_000)} {first}"),
        (2, f"“{second.upper().replace(' ', ' — ')}”"),
        (None, f"{first} {first}"),
    ]
    docs_df = create_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    config = MatchConfig(block_bytes=300)
    matches = collect_tuples(
        find_contamination(docs_df, benchmark_df, config),
        "doc_id",
        "item_id",
        "edit_distance",
        "start_word",
    )
    assert Counter(matches) == {
        (1, 1, 0, 40_000): 2,
        (2, None, 0, 0): 1,
        (None, 1, 0, 0): 2,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(collect_tuples(clean_df, "doc_id", "text")) == Counter(
        make_edge_case_rows()
    )


def test_each_pass_searches_one_benchmark_block(spark, written_plans):
    items = [(seed, generate_text(seed, 30)) for seed in range(9)]
    benchmark_df = create_documents_df(spark, items, "item_id")
    config = MatchConfig(block_bytes=700)
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), *items, (None, items[0][1]), (908, items[1][1])]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, config)
    assert clean_df.columns == docs_df.columns
    assert Counter(
        collect_tuples(materialize(clean_df, "kept"), "doc_id", "text")
    ) == Counter(make_edge_case_rows())
    assert len(written_plans) > 2
    assert all(plan.count("search(") == 1 for plan in written_plans)


def test_verification_batch_size_does_not_affect_matches_for_items_with_shared_prefix():
    prefix = generate_text(0, 12)
    items = [f"{prefix} {generate_text(seed, 20)}" for seed in range(1, 80)]
    hashed_texts = hash_words(
        pa.array([f"{prefix} " * 5 + items[7], prefix, f"{items[3]} {items[3]}"]),
        SpanHasher(),
    )
    hashed_items = hash_words(pa.array(items), SpanHasher())
    index = EditIndex(hashed_items, np.full(len(items), 6))
    index.repeat()
    index.repeat()
    expected = [(0, 7, 0, 60, 92), (2, 3, 0, 0, 32)]
    assert (
        list(zip(*index.search(hashed_texts, collisions_at_once=50)))
        == list(zip(*index.search(hashed_texts)))
        == expected
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert not records(
        find_contamination(
            create_documents_df(spark, []), create_documents_df(spark, rows, "item_id")
        )
    )
    assert not records(
        find_contamination(
            create_documents_df(spark, rows), create_documents_df(spark, [], "item_id")
        )
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_documents_df(spark, [], "item_id")
        ).count()
        == 1
    )


def test_benchmark_quotes_finds_all_exact_matches_and_reports_correct_distances(
    spark, sample_dir
):
    texts = dict(sample_rows(sample_dir))
    items = dict(sample_rows(sample_dir, "benchmark", "item_id", "text"))
    matches = collect_tuples(
        benchmark_quotes(spark, sample_dir), "doc_id", "item_id", "edit_distance"
    )
    exact_matches = {
        (doc_id, item_id, 0)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert exact_matches and exact_matches <= set(matches)
    for doc_id, item_id, distance in set(matches) - exact_matches:
        assert distance == edit_distance(
            tokenize_words(items[item_id]), tokenize_words(texts[doc_id]), anywhere=True
        )
