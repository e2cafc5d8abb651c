from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.arrays import flatten_to_bytes
from skyledger.llm.corpus import is_held_out, read_table
from skyledger.llm.language_model import (
    EOS_TOKEN,
    PRIOR_PIECES,
    PieceModel,
    fit_piece_model,
    load_sentencepiece,
    select_frequent_tokens,
    score_documents,
)
from skyledger.llm.lattice import Lattice, PieceTrie
from skyledger.llm.queries import SCORING_VOCABULARY, language_model_scores
from skyledger.llm.vocabulary import vocabulary_path
from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    records,
    sample_rows,
    create_df_from_tuples,
    collect_tuples,
    split_words,
)
from tests.support import get_query_plan

PIECE_PROBABILITIES = {
    b" ": 0.2,
    b"a": 0.2,
    b"b": 0.1,
    b" a": 0.1,
    b"ab": 0.1,
    b"bab": 0.1,
    b" aba": 0.1,
}
SMALL_MODEL = PieceModel(
    tuple(PIECE_PROBABILITIES),
    np.log(list(PIECE_PROBABILITIES.values())),
    math.log(0.1),
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_sentencepiece(vocabulary_path(SCORING_VOCABULARY))


def iter_segmentations(word: bytes) -> Iterator[list[bytes]]:
    if not word:
        yield []
    for piece in filter(word.startswith, PIECE_PROBABILITIES):
        yield from ([piece, *rest] for rest in iter_segmentations(word[len(piece) :]))


def probability(pieces: list[bytes]) -> float:
    return math.prod(map(PIECE_PROBABILITIES.get, pieces))


def collect_count_columns(rows: list[tuple]) -> list[tuple]:
    """Compute the expected values of all output columns except the lattice score."""
    held_out_flags = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    doc_tokens = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    counts = Counter(
        token
        for held_out, tokens in zip(held_out_flags, doc_tokens)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    doc_probs = [
        [(counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)) for token in tokens]
        for tokens in doc_tokens
    ]
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(map(math.log10, probs)),
        )
        for (doc_id, _), held_out, tokens, probs in zip(
            rows, held_out_flags, doc_tokens, doc_probs
        )
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:5]), round(row[-1], 3)))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b" ", b" a", b" abab", b" bbabababa", b" ab"]
    lattice = Lattice(
        PieceTrie(SMALL_MODEL.pieces),
        SMALL_MODEL.log_probs,
        *flatten_to_bytes(pa.array(words)),
    )
    expected = [sum(map(probability, iter_segmentations(word))) for word in words]
    assert np.exp(lattice.log_likelihoods()) == pytest.approx(expected, rel=1e-9)


def test_em_step_weights_segmentations_by_probability(spark):
    word_counts = {b"abab": 50_000, b"ba": 20_000, b"bbb": 0}
    piece_counts = Counter(
        {piece: PRIOR_PIECES * prob for piece, prob in PIECE_PROBABILITIES.items()}
    )
    for word, count in word_counts.items():
        segmentations = list(iter_segmentations(b" " + word))
        for segmentation in segmentations:
            for piece in segmentation:
                piece_counts[piece] += (
                    count
                    * probability(segmentation)
                    / sum(map(probability, segmentations))
                )
    piece_counts[EOS_TOKEN] = PRIOR_PIECES * 0.1 + 7000
    counts_df = create_df_from_tuples(
        spark,
        [*word_counts.items(), (EOS_TOKEN, 7000)],
        {"token": pa.binary(), "count": pa.int64()},
    )
    model = fit_piece_model(counts_df, SMALL_MODEL, iterations=1)
    assert np.exp([*model.log_probs, model.end_log_prob]) == pytest.approx(
        np.divide([*piece_counts.values()], piece_counts.total())
    )


def test_edge_case_scores_match_reference_implementation(spark, vocabulary):
    assert np.exp(
        [*vocabulary.log_probs, vocabulary.end_log_prob]
    ).sum() == pytest.approx(1)
    log_probs = dict(zip(vocabulary.pieces, vocabulary.log_probs))

    @cache
    def score_word(word: bytes) -> float:
        forward = [0.0]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - 48, 0), end)
                if word[start:end] in log_probs
            ]
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + log_probs[word[start:end]] for start in starts]
                )
            )
        return forward[-1]

    def score_text(text: str | None) -> float:
        words = (f" {word}".encode() for word in split_words(lower_ascii(text)))
        return (sum(map(score_word, words)) + vocabulary.end_log_prob) / math.log(10)

    rows = [
        *make_edge_case_rows(),
        (1, "unbroken" * 1000),
        *((doc_id, generate_text(doc_id, 30).title()) for doc_id in range(2, 20)),
    ]
    scored_df = score_documents(
        create_documents_df(spark, rows),
        vocabulary,
        is_held_out(5),
        iterations=0,
        frequent_words=3,
    )
    assert_close(
        collect_tuples(scored_df),
        [
            (*row, score_text(text))
            for row, (_, text) in zip(collect_count_columns(rows), rows)
        ],
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert not records(
        score_documents(
            create_documents_df(spark, []), SMALL_MODEL, F.lit(False), iterations=1
        )
    )
    scored_df = score_documents(
        create_documents_df(spark, [(1, "A")]), SMALL_MODEL, F.lit(None), iterations=1
    )
    assert_close(
        collect_tuples(scored_df),
        [(1, True, 2, 0, 0, 0.0, math.log10((0.1 + 0.2 * 0.2) * 0.1))],
    )


def test_query_counts_are_exact_and_training_improves_held_out_scores(
    spark, sample_dir, vocabulary
):
    actual = collect_tuples(language_model_scores(spark, sample_dir))
    assert_close(
        [row[:-1] for row in actual], collect_count_columns(sample_rows(sample_dir))
    )
    held_out_df = read_table(spark, sample_dir, "documents").filter(is_held_out(5))
    untrained_scores = collect_tuples(
        score_documents(held_out_df, vocabulary, F.lit(True), iterations=0), "score"
    )
    assert (
        0
        > sum(row[-1] for row in actual if row[1])
        > 0.8 * sum(score for (score,) in untrained_scores)
    )


def test_very_long_word_factorizes_into_independent_segments():
    trie = PieceTrie([b"a", b"b", b"ab"])
    log_probs = np.log([0.5, 0.2, 0.3])
    repeats = 500_000
    lattice = Lattice(
        trie,
        log_probs,
        np.frombuffer(b"ab" * repeats + b"b", np.uint8),
        np.cumsum([0, 2 * repeats, 1]),
    )
    assert lattice.log_likelihoods() == pytest.approx(
        [repeats * np.log(0.4), np.log(0.2)]
    )
    assert lattice.expected_counts(np.array([4, 1])) == pytest.approx(
        [repeats, repeats + 1, 3 * repeats], rel=1e-9
    )


def test_select_frequent_tokens_avoids_top_k_sort_and_respects_limit_with_ties(spark):
    counts = [(b"tied%d" % i, 1) for i in range(3000)] + [
        (b"a", 10**12),
        (b"b", 2),
        (b"long" * 20, 10**13),
    ]
    frequent_df = select_frequent_tokens(
        create_df_from_tuples(
            spark, counts, {"token": pa.binary(), "count": pa.int64()}
        ),
        500,
    )
    assert "TakeOrdered" not in get_query_plan(frequent_df)
    histogram = Counter(count for _, count in collect_tuples(frequent_df))
    assert 400 < histogram.pop(1) <= 498
    assert histogram == {10**12: 1, 2: 1}


def test_broadcast_and_joined_tokens_give_same_scores(spark):
    docs_df = create_documents_df(
        spark, [(1, "ab ab ba ab"), (2, None), (3, "ba b ba")]
    )
    joined, broadcast = (
        collect_tuples(
            score_documents(docs_df, SMALL_MODEL, F.col("doc_id") == 3, 0, limit)
        )
        for limit in (0, 99)
    )
    assert_close(joined, broadcast)
