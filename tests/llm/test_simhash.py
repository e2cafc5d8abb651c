from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skyledger.llm.hamming import find_pairs_within_radius, build_similarity_edges
from skyledger.llm.queries import simhash_groups
from skyledger.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    records,
    sample_rows,
    collect_tuples,
    split_words,
)
from tests.support import find_connected_components


def compute_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_close_pairs(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    return [
        tuple(pair) for pair in np.argwhere(np.triu(distances <= radius, 1)).tolist()
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    expected = []
    for component in find_connected_components(
        range(len(rows)), find_close_pairs(np.array(fingerprints, np.uint64), 3)
    ):
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected += [
            (
                rows[member][0],
                f"{fingerprints[member]:016x}",
                min_doc_id,
                len(component),
            )
            for member in component
        ]
    return expected


def make_clustered_values(count: int) -> np.ndarray:
    """Generate distinct values within Hamming distance 9 of one of three cluster centres."""
    rng = np.random.default_rng(count)
    values = rng.choice(rng.integers(-(2**63), 2**63, 3), count)
    for _ in range(9):
        values ^= rng.integers(2, size=count) << rng.integers(64, size=count)
    return np.unique(values)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = np.random.default_rng(0).choice(make_clustered_values(400), 450)
    bucket_ends = np.repeat([1, 64, 130, 450], [1, 63, 66, 320])
    actual = [
        tuple(pair)
        for pairs in find_pairs_within_radius(fingerprints, bucket_ends, radius)
        for pair in pairs.tolist()
    ]
    assert (
        actual
        == [
            (a, b)
            for a, b in find_close_pairs(fingerprints, radius)
            if b < bucket_ends[a]
        ]
        != []
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_values(1500)
    edges = collect_tuples(
        build_similarity_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            3,
            bucket_rows=60,
        )
    )
    expected_edges = [
        (fingerprints[a], fingerprints[b]) for a, b in find_close_pairs(fingerprints, 3)
    ]
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == find_connected_components(fingerprints.tolist(), expected_edges)


def test_handles_edge_cases_and_large_duplicate_group(spark):
    text = generate_text(1, 600)
    rows = [
        *make_edge_case_rows(),
        (1, "a B c d"),
        (2, "A\tb\n\nc  d"),
        (3, "two words"),
        (None, text),
    ]
    rows += [(doc_id, f"{text} {'more ' * (doc_id % 3)}") for doc_id in range(10, 200)]
    docs_df = create_documents_df(spark, rows)
    actual = collect_tuples(
        group_near_duplicates(docs_df),
        "doc_id",
        "fingerprint",
        "component_id",
        "group_size",
    )
    expected = brute_force_dedup(rows)
    assert Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", *rest)
        for doc_id, fingerprint, *rest in actual
    ) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    retained_ids = Counter(
        doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")
    )
    assert retained_ids == Counter([1, 3, 10, 901, 904, 905, 906, 907, 908, 908, None])


def test_handles_empty_input(spark):
    assert not records(drop_near_duplicates(create_documents_df(spark, [])))


def test_query_matches_brute_force(spark, sample_dir):
    assert sorted(collect_tuples(simhash_groups(spark, sample_dir))) == sorted(
        brute_force_dedup(sample_rows(sample_dir))
    )
