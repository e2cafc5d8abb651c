"""Benchmark decontamination: find documents that contain exact or fuzzy matches of benchmark items."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    SpanHasher,
    expand_ranges,
    flatten_to_bytes,
    chunk_texts,
)
from skyledger.llm.corpus import ROW_KEY, null_to_empty, row_key
from skyledger.llm.edit_search import EditIndex, Matches, Sequences
from skyledger.operators.joins import broadcast_if_small
from skyledger.session import materialize, register_module_by_value

register_module_by_value(__name__)
log = logging.getLogger(__name__)

MATCH_FIELDS = ("item_id", "edit_distance", "item_words", "start_word", "end_word")
MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in MATCH_FIELDS)}>>"
CHUNK_BYTES = 2**19
RECALL_TRIALS = 1000
NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds, recall target and block size for contamination detection.

    Up to `max_edit_share` of an item's words may be inserted, deleted or substituted. Items shorter than
    `min_words` are skipped because they would match by chance. `target_recall` applies to matches with
    the maximum number of edits. The benchmark is indexed in blocks of about `block_bytes`, with one
    pass over the documents per block, so that no task holds more than one block in memory.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.95
    min_words: int = 5
    block_bytes: int = 8 * 1024**2

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share <= 0.35
            and 0 < self.target_recall < 1
            and self.min_words >= 4
        ):
            raise ValueError(
                "Need max_edit_share in [0, 0.35], target_recall in (0, 1) and min_words of 4 or more."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of `docs` row and `benchmark` item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the exact word-level `edit_distance`, `item_words`, and the match's
    `start_word` and `end_word`. The closest match is reported, with ties broken by earliest position.
    Words are alphanumeric runs, compared in lowercase. Exact matches are always found, and there are
    no false positives.

    Null and empty texts never match. Documents are searched in full without being shuffled.
    Null ids and duplicate rows on either side are preserved, other columns are ignored, and the result
    is empty if either input is empty.
    """

    def find_matches(block: DataFrame) -> DataFrame:
        return docs.select("doc_id", F.inline(_match_benchmark_block(block, config)))

    *earlier, last = _partition_benchmark(benchmark, config.block_bytes)
    return reduce(
        DataFrame.unionByName,
        [
            *(materialize(find_matches(block), "quotes") for block in earlier),
            find_matches(last),
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that match any benchmark item, preserving all columns.

    The last benchmark block is applied as a filter. Earlier blocks only materialize the keys of contaminated
    rows, so the documents go through at most one anti join regardless of the number of blocks.
    """

    def is_clean(block: DataFrame) -> Column:
        return F.size(_match_benchmark_block(block, config)) == 0

    *earlier, last = _partition_benchmark(benchmark, config.block_bytes)
    matched_key_dfs = [
        materialize(docs.filter(~is_clean(block)).select(*row_key()), "quoting")
        for block in earlier
    ]
    filtered_df = docs.filter(is_clean(last))
    if not matched_key_dfs:
        return filtered_df
    keys = broadcast_if_small(reduce(DataFrame.unionByName, matched_key_dfs).distinct())
    return (
        filtered_df.select(*row_key(), F.struct("*").alias("row"))
        .join(keys, list(ROW_KEY), "left_anti")
        .select("row.*")
    )


def hash_words(texts: pa.Array, hasher: SpanHasher) -> Sequences:
    """Tokenize each text into lowercase words and hash each word to a 64-bit symbol."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SEPARATOR, " ")
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(cleaned, *pa.array(["", " "], cleaned.type))
    )
    boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE[data], prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = hasher(data, starts, ends)
    return Sequences(
        (hashes ^ (hashes >> 32)).view(np.int64), np.searchsorted(starts, offsets)
    )


def build_index(items: Sequences, config: MatchConfig) -> EditIndex:
    """Build an index, adding embeddings until it covers all items and meets the recall target on randomly edited copies."""
    index = EditIndex(
        items,
        np.floor(np.diff(items.offsets) * config.max_edit_share + 1e-9).astype(
            np.int64
        ),
    )
    rng = np.random.default_rng(0)
    sampled_items = rng.integers(len(index.lengths), size=RECALL_TRIALS)
    edited_copies = [_apply_random_edits(index, item, rng) for item in sampled_items]
    trials = Sequences(
        np.concatenate(edited_copies), np.cumsum([0, *map(len, edited_copies)])
    )
    recall = 0.0
    while recall < config.target_recall or not index.holds_every_item():
        index.repeat()
        matches = index.search(trials)
        recall = (
            np.count_nonzero(sampled_items[matches.text] == matches.item)
            / RECALL_TRIALS
        )
    log.info(
        "%d embeddings of %d items reach a recall of %.3f",
        len(index.embeddings),
        len(index.lengths),
        recall,
    )
    return index


def _apply_random_edits(
    index: EditIndex, item: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of an item with the maximum number of random edits, padded on both sides with random words."""

    def random_words(count: int) -> list[int]:
        return rng.integers(-(2**63), 2**63, count).tolist()

    words = index.items.symbols[
        index.items.offsets[item] : index.items.offsets[item + 1]
    ].tolist()
    for position in sorted(
        rng.choice(len(words), index.max_edits[item], replace=False), reverse=True
    ):
        n_removed, n_added = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        words[position : position + n_removed] = random_words(n_added)
    return np.array(random_words(16) + words + random_words(16))


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items into one or more blocks, collapsing duplicates into a `count` so they cannot cause skew."""
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [
        items.filter(block_id == block).groupBy("item_id", "text").count()
        for block in range(n_blocks)
    ]


def _match_benchmark_block(block: DataFrame, config: MatchConfig) -> Column:
    """Return an array column of the matches between a block's items and the `text` column."""
    items = block.toArrow().sort_by("text")
    words = hash_words(items["text"].combine_chunks(), SpanHasher())
    eligible = np.flatnonzero(np.diff(words.offsets) >= config.min_words)
    if not len(eligible):
        return F.array().cast(MATCHES_TYPE)
    starts = words.offsets[eligible]
    ends = words.offsets[eligible + 1]
    symbols = words.symbols[expand_ranges(starts, ends)[1]]
    index = build_index(Sequences(symbols, np.cumsum([0, *(ends - starts)])), config)
    item_ids = items["item_id"].combine_chunks().take(eligible)
    item_counts = items["count"].to_numpy()[eligible]

    @F.arrow_udf(MATCHES_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch, CHUNK_BYTES)
        ):
            distinct_matches = index.search(hash_words(texts, hasher))
            matches = Matches(
                *np.repeat(distinct_matches, item_counts[distinct_matches.item], axis=1)
            )
            fields = (
                item_ids.take(matches.item),
                matches.distance,
                index.lengths[matches.item],
                matches.start,
                matches.end,
            )
            offsets = np.searchsorted(matches.text, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, MATCH_FIELDS)
            )

    return search(F.make_valid_utf8(null_to_empty("text")))
