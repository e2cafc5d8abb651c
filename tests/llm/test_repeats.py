from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.anchors import anchor_segments
from skyledger.llm.arrays import flatten_to_bytes
from skyledger.llm.queries import repeated_passages
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.run_index import END_MARKER, RunLengthIndex
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
    sample_rows,
    collect_tuples,
    split_words,
)
from tests.support import get_query_plan

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def build_index(passages: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(*flatten_to_bytes(pa.array(passages, pa.binary())))


def brute_force_byte_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, byte length, removed spans and retained bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        np.array(
            [
                hash(text[i : i + window_size])
                for i in range(len(text) - window_size + 1)
            ],
            int,
        )
        for text in texts
    ]
    _, inverse, counts = np.unique(
        np.concatenate(window_hashes), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(hashes) for hashes in window_hashes])
    )
    results = []
    for (doc_id, _), text, starts in zip(
        rows, texts, map(np.flatnonzero, duplicate_masks)
    ):
        start_counts, end_counts = (
            np.bincount(offsets, minlength=len(text) + 1)
            for offsets in (starts, starts + window_size)
        )
        covered = np.cumsum(start_counts - end_counts) > 0
        spans = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~covered[:-1]].tobytes()
        results.append((doc_id, len(text), tuple(map(tuple, spans)), retained_bytes))
    return results


def brute_force_word_spans(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's repeated word spans by counting every sliding window."""
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for words, doc_windows in zip(tokenized_docs, windows):
        covered = np.zeros(len(words) + 1, bool)
        for i, window in enumerate(doc_windows):
            covered[i : i + window_size] |= counts[window] > 1
        results.append(
            tuple(
                map(
                    tuple,
                    np.flatnonzero(np.diff(covered, prepend=False))
                    .reshape(-1, 2)
                    .tolist(),
                )
            )
        )
    return results


def assert_word_spans_match_reference(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    actual = [
        (
            row["doc_id"],
            tuple((span["start"], span["end"]) for span in row["repeated_words"]),
        )
        for row in records(
            remove_repeats(
                create_documents_df(spark, rows), min_words=window_size, **options
            )
        )
    ]
    assert Counter(actual) == Counter(
        zip((doc_id for doc_id, _ in rows), brute_force_word_spans(rows, window_size))
    )


def assert_byte_dedup_matches_reference(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
            row["kept"],
        )
        for row in records(
            remove_repeats(create_documents_df(spark, rows), window_size, **options)
        )
    ]
    assert Counter(actual) == Counter(brute_force_byte_dedup(rows, window_size))


def test_bwt_is_run_length_encoded_with_end_markers_sorted_last():
    index = build_index([b"banana"])
    assert np.repeat(index.letters, index.lengths).tolist() == [
        *b"bnn",
        END_MARKER,
        *b"aaa",
    ]
    assert (index.first.tolist(), index.last.tolist()) == ([1, 3, 0, 2], [1, 5, 0, 6])
    passage = generate_text(1, 200).encode()
    assert (
        len(build_index([passage] * 50).lengths)
        < len(build_index([passage]).lengths) + 60
    )


@settings(deadline=None, database=None)
@given(PASSAGES, st.booleans())
def test_matching_statistics_match_brute_force(passages, duplicate_first):
    passages = passages + passages[:duplicate_first]
    suffixes = [passage[i:] for passage in passages for i in range(len(passage) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert build_index(passages).matching_statistics().tolist() == expected


@settings(deadline=None, database=None)
@given(PASSAGES, st.integers(0, 3))
def test_each_window_has_one_anchor_that_flags_duplicate_candidates(texts, slack):
    zeros = [0] * len(texts)
    batch = pa.record_batch(
        {"id_key": range(len(texts)), "text_key": zeros, "start": zeros, "bytes": texts}
    )
    positions = []
    anchors_by_window = {}
    weights = Counter()
    for segment in (
        row
        for output_batch in anchor_segments(iter([batch]), 6, slack, True)
        for row in output_batch.to_pylist()
    ):
        assert (
            segment["bytes"]
            == texts[segment["id_key"]][segment["start"] : segment["end"]]
        )
        weights[segment["anchor"]] += 1 + segment["recurs"]
        for offset in range(len(segment["bytes"]) - 5):
            positions.append((segment["id_key"], segment["start"] + offset))
            anchors_by_window.setdefault(
                segment["bytes"][offset : offset + 6], []
            ).append(segment["anchor"])
    assert positions == [
        (id_key, offset)
        for id_key, text in enumerate(texts)
        for offset in range(len(text) - 5)
    ]
    assert all(
        len(set(anchors)) == 1 and (len(anchors) == 1 or weights[anchors[0]] > 1)
        for anchors in anchors_by_window.values()
    )


def test_byte_dedup_handles_edge_cases_and_exact_threshold(spark):
    shared_text = "".join(random.Random(1).choices("abcdefgh ", k=800))
    rows = [
        (1, f"<{shared_text[:400]}>"),
        (2, f"[{shared_text[:400]}]"),
        (3, f"<{shared_text[401:]}>"),
        (4, f"[{shared_text[401:]}]"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "z" * 30_000),
        (8, f"{generate_text(8, 50)}{'seven..' * 58}s{generate_text(9, 50)}"),
        (9, f"é{generate_text(10, 100)}é"),
        (10, f"ũ{generate_text(10, 100)}è"),
        (11, generate_text(906, 40_000)[7000:20_000]),
    ]
    assert_byte_dedup_matches_reference(spark, make_edge_case_rows() + rows, 400)


@pytest.mark.parametrize("shard_bytes", [10**6, 300])
def test_removes_common_passage_in_different_contexts(spark, shard_bytes):
    rng = random.Random(2)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    passage = generate_text(3, 12)
    rows = [
        (
            doc_id,
            generate_noise()
            + passage[rng.randrange(9) : rng.randint(15, 60)]
            + generate_noise(),
        )
        for doc_id in range(200)
    ]
    assert_byte_dedup_matches_reference(
        spark,
        rows + [(200 + i, rows[0][1]) for i in range(50)],
        24,
        shard_bytes=shard_bytes,
    )


def test_matches_are_not_joined_back_on_passage_digest(spark):
    text = generate_text(4, 40)
    rows = [(i, f"{text[:i]}#{text[i:]}") for i in range(60)] + [(60, text), (61, text)]
    plan = get_query_plan(remove_repeats(create_documents_df(spark, rows), 24))
    assert not [
        line for line in plan.splitlines() if "Join" in line and "digest" in line
    ]
    assert_byte_dedup_matches_reference(spark, rows, 24, shard_bytes=2000)


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    passages = [over_limit, over_limit, at_limit, at_limit, ""]
    rows = [
        (i, f"{generate_text(i, 30)} <{i} {passage} {i}> {generate_text(10 + i, 30)}")
        for i, passage in enumerate(passages)
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_tuples(
        repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_words",
    )
    assert sorted(actual) == [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]


def test_word_spans_handle_edge_cases_and_whitespace_variants(spark):
    shared_words = split_words(generate_text(1, 51))
    rows = [
        (1, " ".join(shared_words)),
        (2, "\r\n\t".join(shared_words)),
        (3, " ".join(shared_words) + "\0"),
        (4, "x" + " ".join(shared_words)),
        (5, "\xa0".join(shared_words)),
        (6, " ".join(shared_words[:25])),
        (7, " ".join(shared_words[25:])),
        (8, "x " * 51),
        (9, "y " * 52),
    ]
    assert_word_spans_match_reference(spark, make_edge_case_rows() + rows, 51)


def test_word_spans_stop_at_passage_boundary_across_many_contexts(spark):
    rows = [
        (
            doc_id,
            f"before{doc_id} {generate_text(2, 8)} after{doc_id} {generate_text(3, 7)} end{doc_id}",
        )
        for doc_id in range(600)
    ]
    assert_word_spans_match_reference(spark, rows, 8, shard_bytes=300)


def test_handles_empty_input(spark):
    assert not records(remove_repeats(create_documents_df(spark, [])))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert_word_spans_match_reference(spark, rows, 51)


def test_query_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir)
    word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_word_spans(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            n_words,
        )
        for (doc_id, size, spans, retained_bytes), n_words in zip(
            brute_force_byte_dedup(rows, 400), word_counts
        )
    ]
    assert sorted(collect_tuples(repeated_passages(spark, sample_dir))) == sorted(
        expected
    )
