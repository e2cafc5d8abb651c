"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.samples import bind_once
from skyledger.llm.arrays import chunk_by_size
from skyledger.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    null_to_empty,
    row_key,
    split_words,
)
from skyledger.llm.hamming import BITS, BUCKET_ROWS, build_similarity_edges
from skyledger.llm.lookup import salted_join
from skyledger.operators.components import connected_components
from skyledger.operators.ranking import top_n_per_group
from skyledger.session import materialize, register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS, RADIUS = 3, 3
HASHES_PER_CHUNK = 2**15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, row key and `fingerprint`, the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle
    is treated as one shingle; null text or text with no words has fingerprint zero. Tied bits are zero.
    """

    def hash_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(shingle_words))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(starts, lambda start: F.xxhash64(build_shingle(start)))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    hashes = bind_once(split_words(ascii_lower(null_to_empty("text"))), hash_shingles)
    hashed = docs.select(
        F.col("doc_id").cast("long"), *row_key(), hashes.alias("hashes")
    )
    return hashed.mapInArrow(
        _fingerprint_batches,
        "doc_id long, id_key long, text_key long, fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return the `compute_fingerprints` columns plus `component_id`, `group_size` and `is_first` for each input row.

    Fingerprints within Hamming distance `radius` are linked, and each connected component forms a group.
    `component_id` is the group's minimum `doc_id`, or null if no member has one; `is_first` marks that member
    and its duplicate rows. Duplicate rows share a group, as do all texts with no words. Fingerprints are
    deduplicated before comparison. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    member = F.struct(*ROW_KEY, "doc_id")
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min(member).alias("first"), F.count("*").alias("group_size")
    )
    deduped = materialize(deduped, "fingerprint-classes")
    components = connected_components(
        build_similarity_edges(deduped, radius, bucket_rows)
    )
    linked = materialize(
        deduped.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    groups = linked.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    linked_groups = salted_join(
        linked.select("fingerprint", "component"),
        groups,
        "component",
        ["fingerprint"],
        "inner",
    )
    group_lookup = deduped.join(linked, "fingerprint", "left_anti").unionByName(
        linked_groups.drop("component")
    )
    return salted_join(
        fingerprints, group_lookup, "fingerprint", ROW_KEY, "inner"
    ).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        member.eqNullSafe(F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum `doc_id`, preserving all columns."""
    representatives = group_near_duplicates(docs, shingle_words, radius).filter(
        "is_first"
    )
    retained_docs = docs.select(*row_key(), F.struct("*").alias("row")).join(
        representatives, list(ROW_KEY), "left_semi"
    )
    return top_n_per_group(retained_docs, ROW_KEY, ROW_KEY, 1).select("row.*")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["hashes"].value_lengths().to_numpy()
        fingerprints = np.zeros(len(batch), np.int64)
        for rows in chunk_by_size(counts + 1, HASHES_PER_CHUNK):
            fingerprints[rows] = _bitwise_majority(
                batch["hashes"][rows].flatten().to_numpy(), counts[rows]
            )
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of `hashes`, with group sizes given by `counts`."""
    nonempty = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[nonempty]
    thresholds = counts[nonempty] // 2
    majority = np.zeros(len(counts), np.int64)
    for bit in range(BITS):
        majority[nonempty] |= (
            np.add.reduceat(hashes >> bit & 1, starts) > thresholds
        ).astype(np.int64) << bit
    return majority
