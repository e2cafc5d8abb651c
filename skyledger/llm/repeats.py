"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

A corpus is too large for one index, so sliding windows are partitioned such that equal windows share a shard:

1. Assign each window an anchor. Windows whose anchor occurs only once cannot repeat and are filtered out.
2. Assign each anchor to the shard of its first occurrence. This keeps the windows of a copied passage together,
   so they are shuffled as one substring. Identical passages are capped at two copies before the shuffle.
3. Repartition oversized shards by progressively longer anchors, and finally by whole windows.

Each shard is then loaded into a run-length index, whose matching statistics alone determine what repeats. It reports
the unique windows: each has a single location, so no join back to a passage's copies is needed.

Repeated word sequences are found the same way, after encoding each word as a fixed-width hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextvars import copy_context
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.samples import bind_once
from skyledger.llm.anchors import BLOCK_BYTES, anchor_segments
from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    split_batches_by_size,
    to_binary_array,
    flatten_to_bytes,
    align_batches_by_key,
)
from skyledger.llm.corpus import ROW_KEY, null_to_empty, row_key
from skyledger.llm.run_index import RunLengthIndex
from skyledger.operators.joins import broadcast_if_small, join_skewed
from skyledger.session import (
    discarding_intermediates,
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

MIN_LENGTH = 400
WORD_HASH_BYTES = 4
# Building an index needs about 100 times the shard size in memory.
SHARD_BYTES = 2 * 1024**2
CHUNK_BYTES = 2**16
SLACK_DIVISOR = 8
SEGMENTS_SCHEMA = (
    "id_key long, text_key long, start long, end long, anchor long, recurs boolean"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, `end`) and the `kept` bytes for each input row.

    A byte of UTF-8 text is removed if it lies in a `min_length`-byte substring that also starts at another
    position, in the same text or another. All occurrences are removed, so there is no tie-breaking and duplicate
    rows are all emptied. `kept` is binary because a span boundary can fall inside a character. Null text is treated
    as empty, and texts are never truncated. Null ids pass through, other columns are ignored,
    and empty input produces empty output.

    A long passage of short words can fall below the byte threshold. If `min_words` is set, a second search adds
    `repeated_words`: the maximal spans, as 0-based word offsets, covered by sequences of that many words that also
    start elsewhere in the input. Words are split on ASCII whitespace and compared by a 32-bit hash.
    These spans are informational and do not affect `removed` or `kept`.
    """
    texts = docs.select(
        "doc_id", *row_key(), null_to_empty("text").cast("binary").alias("bytes")
    )
    word_spans = (
        {"repeated_words": _find_repeated_word_spans(texts, min_words, shard_bytes)}
        if min_words
        else {}
    )
    spans_by_column = word_spans | {
        "removed": _find_repeated_spans(texts, min_length, shard_bytes)
    }
    for name, spans in spans_by_column.items():
        texts = (
            texts.join(spans, list(ROW_KEY), "left")
            .withColumn(name, F.coalesce("spans", F.array()))
            .drop("spans")
        )
    n_bytes = F.length("bytes").cast("long")
    return texts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "removed",
        _extract_remaining_bytes().alias("kept"),
        *word_spans,
    )


def _find_repeated_spans(
    texts: DataFrame, min_symbols: int, shard_bytes: int, symbol_bytes: int = 1
) -> DataFrame:
    """Return the row key and the `spans` covered by repeated windows, in units of `symbol_bytes` bytes."""
    min_length = min_symbols * symbol_bytes
    passages = _rebalance_shards(
        _find_candidate_passages(texts, min_length), min_length, shard_bytes
    )
    candidates = passages.select(
        *ROW_KEY,
        "start",
        (F.col("start") + F.length("bytes") - min_length + 1).alias("end"),
    )
    return _compute_covered_spans(
        candidates,
        _find_unique_windows(passages, min_length),
        min_symbols,
        symbol_bytes,
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Find repeated word `spans`, discarding intermediate data to free disk space for the next search."""
    encoded = texts.select(*ROW_KEY, "bytes").mapInArrow(
        _encode_word_hashes, "id_key long, text_key long, bytes binary"
    )
    outer_context = copy_context()
    with discarding_intermediates(texts.sparkSession):
        return outer_context.run(
            materialize,
            _find_repeated_spans(encoded, min_words, shard_bytes, WORD_HASH_BYTES),
            "word-spans",
        )


def _encode_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text's `bytes` with the concatenated hashes of its words."""
    hasher = SpanHasher()
    for batch in split_batches_by_size(batches, "bytes", CHUNK_BYTES):
        data, offsets = flatten_to_bytes(batch["bytes"])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.append(in_word, False) & np.append(False, in_word)
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        # Include the length to distinguish words that differ only in trailing zero bytes.
        hashes = (
            hasher(data, starts, ends) + (ends - starts).astype(np.uint64)
        ) * np.uint64(GOLDEN_RATIO_64)
        hash_bytes = (hashes >> 32).astype("<u4").view(np.uint8)
        encoded = to_binary_array(
            hash_bytes, np.searchsorted(starts, offsets) * WORD_HASH_BYTES
        )
        yield batch.drop_columns("bytes").append_column(
            "bytes", encoded.cast(pa.binary())
        )


def _find_candidate_passages(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, `start`, `shard` and `bytes` of passages whose windows have a repeated anchor."""
    texts = texts.filter(F.length("bytes") >= min_length).select(
        *ROW_KEY, F.lit(0).alias("start"), "bytes"
    )
    split_segments = partial(
        anchor_segments, window=min_length, slack=min_length // 2, with_bytes=False
    )
    segments = materialize(
        texts.mapInArrow(split_segments, SEGMENTS_SCHEMA), "segments"
    )
    block = F.expr(f"start DIV {BLOCK_BYTES}")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.min(F.xxhash64(*ROW_KEY, block)).alias("shard"),
            F.expr("count(*) > 1 OR any(recurs)").alias("again"),
        )
        .filter("again")
        .drop("again")
    )
    candidates = join_skewed(
        segments, materialize(shared_anchors, "shared-anchors"), ["anchor"]
    )
    candidate_spans = (
        candidates.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "shard", block)
        .agg(
            _union_spans(F.col("start"), F.col("end") - min_length + 1).alias("windows")
        )
        .select(*ROW_KEY, "shard", F.inline("windows"))
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list(
                F.struct("start", "shard", (F.col("end") + min_length - 1).alias("end"))
            ).alias("spans")
        )
    )

    def extract_passages(data: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "bytes", _slice_bytes(data, span["start"], span["end"])
            ),
        )

    joined = texts.drop("start").join(candidate_spans, list(ROW_KEY))
    return joined.select(
        *ROW_KEY, F.inline(bind_once(F.col("bytes"), extract_passages))
    ).drop("end")


def _rebalance_shards(
    passages: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Add each passage's `digest` and repartition shards whose distinct passages exceed `shard_bytes`."""
    balanced_dfs, slack = [], min_length // 2
    while True:
        passages = materialize(
            passages.withColumn("digest", F.unhex(F.sha2("bytes", 256))), "passages"
        )
        passage_sizes = passages.groupBy("shard", "digest").agg(
            (F.max(F.length("bytes")) * _capped_copy_count()).alias("size")
        )
        shard_sizes = passage_sizes.groupBy("shard").agg(F.sum("size").alias("size"))
        oversized = materialize(
            shard_sizes.filter(F.col("size") > shard_bytes).select("shard"), "crowded"
        )
        if slack is None or oversized.isEmpty():
            return reduce(DataFrame.unionByName, balanced_dfs, passages)
        oversized = broadcast_if_small(oversized)
        balanced_dfs.append(passages.join(oversized, "shard", "left_anti"))
        split_segments = partial(
            anchor_segments, window=min_length, slack=slack, with_bytes=True
        )
        segments = passages.join(oversized, "shard", "left_semi").mapInArrow(
            split_segments, f"{SEGMENTS_SCHEMA}, bytes binary"
        )
        passages = segments.select(
            *ROW_KEY, "start", F.col("anchor").alias("shard"), "bytes"
        )
        slack = slack // SLACK_DIVISOR if slack else None


def _find_unique_windows(passages: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, `start` and `end` of each run of windows that occur only once."""
    # Only a passage with no duplicates can have unique windows, and for it these minimums are its actual location.
    location_cols = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
    return (
        passages.groupBy("shard", "bytes")
        .agg(_capped_copy_count().alias("copies"), *location_cols)
        .repartition(get_shuffle_partitions(passages.sparkSession), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_index_shards, min_length=min_length),
            "id_key long, text_key long, start long, end long",
        )
    )


def _index_shards(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Index the shards and yield their runs of unique windows.

    Small shards share an index. No window position belongs to two passages, so every match is between distinct locations.
    """
    for batch in align_batches_by_key(
        split_batches_by_size(batches, "bytes", CHUNK_BYTES), "shard"
    ):
        rows = np.repeat(np.arange(len(batch)), batch["copies"].to_numpy())
        data, offsets = flatten_to_bytes(batch["bytes"].take(rows))
        matched_ids, match_starts, match_ends = RunLengthIndex(
            data, offsets
        ).long_matches(min_length)
        # Unique windows run from a passage's start or the end of a match to the next match or the passage's end.
        passage_ids = np.append(matched_ids, np.arange(len(rows)))
        starts = np.append(match_ends - min_length + 1, np.zeros(len(rows), np.int64))
        ends = np.append(match_starts, np.diff(offsets) - min_length + 1)
        starts, ends = (
            bounds[np.lexsort((bounds, passage_ids))] for bounds in (starts, ends)
        )
        is_nonempty = starts < ends
        source_rows = rows[np.sort(passage_ids)[is_nonempty]]
        keys = {name: batch[name].take(source_rows) for name in ROW_KEY}
        shift = batch["start"].to_numpy()[source_rows]
        yield pa.record_batch(
            keys
            | {"start": starts[is_nonempty] + shift, "end": ends[is_nonempty] + shift}
        )


def _compute_covered_spans(
    candidates: DataFrame,
    unique_windows: DataFrame,
    min_symbols: int,
    symbol_bytes: int,
) -> DataFrame:
    """Return each text's maximal `spans` covered by candidate windows, after excluding the unique windows.

    A run of repeated windows starts at a candidate start or a unique end, and stops at the next candidate end
    or unique start. Only windows that start on a symbol boundary count.
    """

    def to_symbol_span(start: Column, end: Column) -> Column:
        return _make_span(F.ceil(start / symbol_bytes), F.ceil(end / symbol_bytes))

    bounds = F.collect_set(F.struct("start", "end"))
    runs = F.zip_with(
        F.sort_array(bounds["start"]), F.sort_array(bounds["end"]), to_symbol_span
    )
    repeated = F.filter(runs, lambda run: run["start"] < run["end"])
    covered = F.transform(
        repeated, lambda run: _make_span(run["start"], run["end"] + min_symbols - 1)
    )
    by_text = candidates.union(unique_windows.select(*ROW_KEY, "end", "start")).groupBy(
        *ROW_KEY
    )
    return by_text.agg(bind_once(covered, _merge_spans).alias("spans"))


def _capped_copy_count() -> Column:
    """Count a passage's copies, capped at two because two are enough to detect a repeat."""
    return F.least(F.count("*"), F.lit(2))


def _union_spans(start: Column, end: Column) -> Column:
    """Aggregate a group's distinct spans into sorted, merged spans. The collected set is bounded by one text's size."""
    return _merge_spans(F.collect_set(_make_span(start, end)))


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _make_span)

    sorted_starts = F.sort_array(spans["start"])
    sorted_ends = F.sort_array(spans["end"])
    return bind_once(
        sorted_starts,
        lambda starts: bind_once(sorted_ends, partial(merge_sorted, starts)),
    )


def _extract_remaining_bytes() -> Column:
    def slice_gaps(data: Column) -> Column:
        starts = F.array_prepend("removed.end", F.lit(0).cast("long"))
        ends = F.array_append("removed.start", F.length(data).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(data, start, end).cast("string"),
        )

    return F.array_join(bind_once(F.col("bytes"), slice_gaps), "").cast("binary")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
