"""Pack document pieces into as few training sequences as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.patterns import PackingPattern, plan_patterns
from skyledger.operators.joins import broadcast_if_small, get_target_split_count
from skyledger.session import materialize

SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
MAX_BROADCAST_SLOTS = 2_000_000


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` so that no sequence's total `length` exceeds `capacity`.

    A corpus-wide packing plan is built from the histogram of piece lengths. Pieces of each length are then
    ranked by row hash, and each rank maps to a position in the plan. Sequence ids are consecutive from 0.
    Duplicate rows are packed separately, and empty input gives empty output. Existing `sequence_id` and
    `offset` columns are replaced. A null or out-of-range length raises `ValueError`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {capacity}."
        )
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_patterns(histogram, capacity))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces)
        .join(broadcast_if_small(slots, MAX_BROADCAST_SLOTS), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated binary `ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, using salted shards because lengths can be heavily skewed."""
    hashed = pieces.select("length", F.struct("*").alias("row")).withColumn(
        "draw", F.xxhash64("row")
    )
    hashed = hashed.withColumn(
        "shard", F.pmod("draw", get_target_split_count(pieces.sparkSession))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        hashed.groupBy("length", "shard")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("length", "shard").orderBy("draw"))
        - 1
    )
    return hashed.join(shard_offsets, ["length", "shard"]).select(
        "row", "length", rank.alias("rank")
    )


def _slots(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of ranks to its first sequence id and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.copies.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            slots.append(
                dict(
                    zip(
                        SLOT_FIELDS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            copies,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += copies * length
        sequence_id += pattern.sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(SLOT_FIELDS, pa.int64()))
    )
