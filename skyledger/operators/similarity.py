"""Approximate nearest-neighbour search over vectors, with recall measured on a sample.

Each pass encodes every vector as a path of pivots (residual quantization), with enough levels to keep cells
small, then sorts by path and splits the result into blocks. Each vector is compared with its block and with
the current neighbours of that block's members, which covers its neighbours' neighbours. Passes repeat with
new pivots until the target recall is reached on a sample whose ground truth comes from a full scan.
The block size doubles whenever a pass improves recall too little, so the search always reaches the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import top_n_per_group
from skyledger.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "id string, neighbour string, distance double"
_MAX_DISTANCES_PER_CHUNK = 2**22
_REFINEMENT_ITERATIONS = 3
# Minimum fraction of the sample's missing neighbours that a pass is expected to find.
_MIN_GAIN = 0.25


@dataclass(frozen=True)
class SearchSettings:
    """Per-pass search parameters and the stopping criterion. Only pivots and the sample are shared between tasks."""

    block_rows: int = 1024
    rows_per_cell: int = 16
    pivots_per_level: int = 16
    training_rows: int = 4096
    # Extra neighbours retained between passes, used only to discover more candidates.
    spare_neighbours: int = 7
    sample_rows: int = 400
    recall: float = 0.97


def find_nearest_neighbours(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    count: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate `count` nearest other ids per id as `neighbour`, with exact Euclidean `distance` and `position`."""
    points = materialize(
        df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")),
        "vectors",
    )
    num_points = points.count()
    count = min(count, num_points - 1)
    neighbours = df.sparkSession.createDataFrame(
        [], f"{_PAIRS_SCHEMA}, position int"
    ).limit(0)
    if count < 1:
        return neighbours.withColumnRenamed("id", id_col)

    num_retained = count + settings.spare_neighbours
    block_rows = settings.block_rows
    recall = 0.0
    kth_distances = (
        _sample_exact_kth_distances(points, num_points, count, settings)
        if block_rows < num_points
        else {}
    )
    for pass_number in numbers(1):
        blocks = _assign_blocks(
            points, num_points, block_rows, settings, seed=pass_number
        )
        candidates = _search_blocks(blocks, neighbours, num_retained).unionByName(
            neighbours.drop("position")
        )
        deduplicated = (
            candidates.repartition("id")
            .groupBy("id", "neighbour")
            .agg(F.min("distance").alias("distance"))
        )
        neighbours = materialize(
            top_n_per_group(
                deduplicated, ["id"], ["distance", "neighbour"], num_retained
            ),
            "neighbours",
        )
        nearest = neighbours.filter(F.col("position") <= count)
        if block_rows >= num_points:
            break
        sampled = nearest.filter(F.col("id").isin(list(kth_distances))).collect()
        previous_recall = recall
        recall = sum(row.distance <= kth_distances[row.id] for row in sampled) / (
            len(kth_distances) * count
        )
        log.info(
            "Pass %d with blocks of %d has a recall of %.3f.",
            pass_number,
            block_rows,
            recall,
        )
        if recall >= settings.recall and nearest.count() == num_points * count:
            break
        if pass_number > 1 and recall - previous_recall <= _MIN_GAIN * (
            1 - previous_recall
        ):
            block_rows *= 2
    return nearest.withColumnRenamed("id", id_col)


def _sample_exact_kth_distances(
    points: DataFrame, num_points: int, count: int, settings: SearchSettings
) -> dict[str, float]:
    """Return the exact distance to the `count`-th nearest neighbour for a sample of ids."""
    ids, vectors = _sample_vectors(points, num_points, settings.sample_rows, seed=0)
    candidates = points.mapInArrow(
        partial(_search_batches, ids, vectors, count), _PAIRS_SCHEMA
    )
    return dict(
        top_n_per_group(candidates, ["id"], ["distance"], count)
        .groupBy("id")
        .max("distance")
        .collect()
    )


def _assign_blocks(
    points: DataFrame,
    num_points: int,
    block_rows: int,
    settings: SearchSettings,
    seed: int,
) -> DataFrame:
    """Sort vectors by pivot path and assign each to a `block` of at most `block_rows` consecutive rows."""
    if block_rows >= num_points:
        return points.withColumn("block", F.lit(0))
    levels = math.ceil(
        math.log(num_points / settings.rows_per_cell + 1, settings.pivots_per_level)
    )
    pivots = _fit_pivots(
        _sample_vectors(points, num_points, settings.training_rows, seed)[1],
        levels,
        settings.pivots_per_level,
    )
    encoded_points = points.mapInArrow(
        partial(_add_pivot_paths, pivots),
        "id string, vector array<double>, path array<bigint>",
    )
    order_by = ["path", F.xxhash64(F.lit(seed), "id")]
    num_partitions = min(
        get_shuffle_partitions(points.sparkSession),
        math.ceil(num_points / block_rows / 8),
    )
    sorted_points = encoded_points.repartitionByRange(
        num_partitions, *order_by
    ).sortWithinPartitions(*order_by)
    block_id = F.floor(F.monotonically_increasing_id() / block_rows)
    return materialize(
        sorted_points.select("id", "vector", block_id.alias("block")), "blocks"
    )


def _search_blocks(blocks: DataFrame, neighbours: DataFrame, count: int) -> DataFrame:
    """Compare the members of each block with one another and with the current `neighbours` of any member."""
    neighbour_ids = (
        blocks.join(neighbours, "id")
        .select("block", F.col("neighbour").alias("id"))
        .distinct()
    )
    external_neighbours = neighbour_ids.join(
        blocks.withColumnRenamed("block", "home"), "id"
    ).filter("block != home")
    return (
        blocks.withColumn("home", F.col("block"))
        .unionByName(external_neighbours)
        .repartition(get_shuffle_partitions(blocks.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(lambda block: _search_block(block, count), _PAIRS_SCHEMA)
    )


def _sample_vectors(
    points: DataFrame, num_points: int, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most `size` ids and their vectors. Downsampling first keeps each task from sending `size` rows."""
    presampled = points.sample(min((2 * size + 100) / num_points, 1.0), seed=seed)
    return _unpack_vectors(
        presampled.orderBy(F.xxhash64(F.lit(seed), "id")).limit(size).toArrow()
    )


def _fit_pivots(
    sample: np.ndarray, levels: int, pivots_per_level: int
) -> list[np.ndarray]:
    """Fit each level's pivots by k-means on the residuals of the previous levels. All parent cells share these pivots."""
    pivots_by_level = []
    for level in range(levels):
        pivots = np.roll(sample, level * pivots_per_level, axis=0)[:pivots_per_level]
        for _ in range(_REFINEMENT_ITERATIONS):
            assignments = _find_nearest_indices(sample, pivots, 1)[:, 0]
            pivots = np.array(
                [
                    sample[assignments == pivot_index].mean(axis=0)
                    for pivot_index in np.unique(assignments)
                ]
            )
        sample = sample - pivots[_find_nearest_indices(sample, pivots, 1)[:, 0]]
        pivots_by_level.append(pivots)
    return pivots_by_level


def _add_pivot_paths(
    levels: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        residuals, path = _unpack_vectors(batch)[1], []
        for pivots in levels:
            path.append(_find_nearest_indices(residuals, pivots, 1)[:, 0])
            residuals = residuals - pivots[path[-1]]
        yield batch.append_column(
            "path", pa.array(list(np.column_stack(path)), pa.list_(pa.int64()))
        )


def _unpack_vectors(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(zero_copy_only=False), np.stack(
        table["vector"].to_numpy(zero_copy_only=False)
    )


def _find_nearest_indices(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of up to `count` nearest vectors for each query, in no particular order."""
    count, squared_norms = min(count, len(vectors)), np.einsum(
        "ij,ij->i", vectors, vectors
    )
    chunks = np.array_split(
        queries, math.ceil(len(queries) * len(vectors) / _MAX_DISTANCES_PER_CHUNK)
    )
    return np.vstack(
        [
            np.argpartition(squared_norms - 2 * chunk @ vectors.T, count - 1)[
                :, :count
            ].copy()
            for chunk in chunks
        ]
    )


def _build_neighbour_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    count: int,
) -> pa.RecordBatch:
    """Pair each query with at least its `count` nearest candidates, excluding self-matches."""
    ids, vectors = _unpack_vectors(candidates)
    nearest_indices = _find_nearest_indices(queries, vectors, count + 1)
    repeated_query_ids = np.repeat(query_ids, nearest_indices.shape[1])
    neighbour_ids = ids[nearest_indices].ravel()
    columns = {
        "id": pa.array(repeated_query_ids, pa.string()),
        "neighbour": pa.array(neighbour_ids, pa.string()),
        "distance": np.linalg.norm(
            vectors[nearest_indices] - queries[:, None], axis=2
        ).ravel(),
    }
    return pa.record_batch(columns).filter(repeated_query_ids != neighbour_ids)


def _search_batches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _build_neighbour_pairs(query_ids, queries, batch, count) for batch in batches
    )


def _search_block(block: pa.Table, count: int) -> pa.Table:
    members = block.filter(block["block"].to_numpy() == block["home"].to_numpy())
    return pa.Table.from_batches(
        [_build_neighbour_pairs(*_unpack_vectors(members), block, count)]
    )
