from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.packing import assemble_sequences, pack_pieces
from skyledger.llm.patterns import best_fit_decreasing, plan_patterns
from skyledger.llm.queries import PACKING_TOKENIZER, packed_documents
from skyledger.llm.tokens import CachedWordEncoder, tokenize_and_split
from skyledger.llm.vocabulary import read_vocabulary, vocabulary_path
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    records,
    sample_rows,
    create_df_from_tuples,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'<#|aZé×÷ſѐ5😀 \u0085 ́\x1c\0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return CachedWordEncoder(read_vocabulary(path)), Tokenizer.from_file(path)


def compute_expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        for piece_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def compute_sequence_lengths(packed_pieces: list[dict], capacity: int) -> Counter:
    lengths = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return lengths


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_word_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_packing_plan_uses_each_piece_exactly_once(histogram):
    used_counts = Counter()
    for length_counts, num_sequences in plan_patterns(histogram, 40):
        assert sum(length_counts.elements()) <= 40 and num_sequences > 0
        used_counts.update(
            {length: count * num_sequences for length, count in length_counts.items()}
        )
    assert used_counts == histogram


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 40), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    actual = [
        sum(counts.elements())
        for counts, num_sequences in best_fit_decreasing(histogram, 40)
        for _ in range(num_sequences)
    ]
    assert sorted(actual) == sorted(bin_loads)


def test_exact_fit_patterns_use_fewer_sequences_than_best_fit():
    count = 10**12
    histogram = {
        70: count,
        30: count,
        44: count,
        28: 2 * count,
        43: count,
        19: 3 * count,
    }
    plan = plan_patterns(histogram, 100)
    assert [
        (sorted(length_counts.elements()), num_sequences)
        for length_counts, num_sequences in plan
    ] == [
        ([30, 70], count),
        ([28, 28, 44], count),
        ([19, 19, 19, 43], count),
    ]
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(histogram, 100))
        > 3 * count
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [*make_edge_case_rows(), (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, rows), vocabulary_path(PACKING_TOKENIZER), 64, 2
        ),
        64,
    )
    packed_pieces = records(packed_df)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    assert {
        seq_id: len(row["ids"]) // 4 for seq_id, row in sequences.items()
    } == compute_sequence_lengths(packed_pieces, 64)
    actual = []
    for piece in packed_pieces:
        sequence = sequences[piece["sequence_id"]]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )
        ids = sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]]
        actual.append(
            (piece["doc_id"], piece["piece"], piece["start"], piece["length"], ids)
        )
    assert Counter(actual) == Counter(compute_expected_pieces(tokenizer, rows, 64))


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert not records(
        pack_pieces(
            tokenize_and_split(
                create_documents_df(spark, []),
                vocabulary_path(PACKING_TOKENIZER),
                64,
                2,
            ),
            64,
        )
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df_from_tuples(
                spark, [(0,), (65,), (None,), (64,)], {"length": pa.int64()}
            ),
            64,
        )


def test_packed_documents_match_reference_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer
):
    packed_pieces = records(packed_documents(spark, sample_dir))
    expected_pieces = compute_expected_pieces(tokenizer, sample_rows(sample_dir), 1024)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces]
    assert sorted(tuple(piece.values())[:5] for piece in packed_pieces) == sorted(
        expected
    )
    lengths = compute_sequence_lengths(packed_pieces, 1024)
    assert len(lengths) <= 1.01 * math.ceil(lengths.total() / 1024)
