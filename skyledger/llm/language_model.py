"""Score documents with a unigram subword language model, marginalising over all segmentations.

Each word is prefixed with a space and no piece spans two words, so a document's lattice is the
concatenation of its word lattices. Each distinct word is scored once, and the scores are summed per document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import split_batches_by_size, flatten_to_bytes
from skyledger.llm.corpus import null_to_empty
from skyledger.llm.lattice import Lattice, PieceTrie
from skyledger.llm.vocabulary import read_vocabulary
from skyledger.operators.joins import join_skewed
from skyledger.session import materialize, register_module_by_value

register_module_by_value(__name__)

# End-of-sequence (EOS) token appended to every document. Words are never empty, so it cannot collide with one.
EOS_TOKEN = b""
EM_ITERATIONS = 2
# Prior strength: the total pseudo-count given to the vocabulary's original probabilities.
PRIOR_PIECES = 10_000
PRIOR_EOS_PROBABILITY = 1e-3
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 2**18, 64
HISTOGRAM_BINS_PER_DOUBLING = 8
TEXT_BYTES_AT_ONCE = 2**22
WORD_BYTES_AT_ONCE = 2**16
SUM_COLUMNS = ("n_known", "base_score", "score")
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
RARE_TOKENS_SCHEMA = "rare array<struct<token: binary, uses: long>>"


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces as bytes, with natural log-probabilities. The piece and EOS probabilities sum to one."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray
    end_log_prob: float


def load_sentencepiece(path: str) -> PieceModel:
    """Load a SentencePiece vocabulary and its scores, adding missing single bytes so any word can be segmented.

    Unigram scores are log-probabilities. BPE scores are negative ranks, which are detected by all being
    integers and converted to probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=read_vocabulary(path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    weights = (
        1 / (10 + np.minimum(abs(scores), len(ids)))
        if (scores % 1 == 0).all()
        else np.exp(scores)
    )
    piece_weights = Counter({bytes([byte]): weights.min() for byte in range(256)})
    for piece_id, weight in zip(ids, weights):
        piece_weights[
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
        ] += weight
    probs = (
        np.array(list(piece_weights.values()))
        / piece_weights.total()
        * (1 - PRIOR_EOS_PROBABILITY)
    )
    return PieceModel(
        tuple(piece_weights), np.log(probs), math.log(PRIOR_EOS_PROBABILITY)
    )


def score_documents(
    docs: DataFrame,
    vocabulary: PieceModel,
    held_out: Column,
    iterations: int = EM_ITERATIONS,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full text of every row.

    Tokens are the ASCII-lowercased words followed by one EOS token. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (seen in training), `train_tokens`, and two log10 probabilities: `base_score`
    from word counts with add-0.5 smoothing, and `score` from the lattice.

    Null or empty text yields only the EOS token. A null `held_out` is treated as true. Null ids pass through,
    and duplicate rows are each trained on and scored. With no training rows or zero `iterations`, the
    vocabulary's original scores are used. Other columns are ignored, and empty input gives empty output.
    """
    held_out = F.coalesce(held_out, F.lit(True))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.alias("held_out"),
        null_to_empty("text").alias("text"),
    )
    counts = materialize(count_tokens(texts), "token-counts")
    n_train, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    model = fit_piece_model(counts, vocabulary, iterations)
    token_scores = counts.mapInArrow(
        partial(_score_tokens, model=model, trie=PieceTrie(model.pieces)),
        "token binary, count long, score double",
    ).withColumns(
        {
            "n_known": (F.col("count") > 0).cast("long"),
            "base_score": F.log10(
                (F.col("count") + 0.5) / (n_train + 0.5 * (n_distinct + 1))
            ),
        }
    )
    return _sum_token_scores(
        texts, materialize(token_scores, "token-scores"), frequent_words
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        *SUM_COLUMNS[1:],
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return every distinct `token` as bytes, with its `count` in the rows that are not `held_out`."""
    batch_counts = texts.select("held_out", "text").mapInArrow(
        _count_batch_tokens, "token binary, count long"
    )
    return batch_counts.groupBy("token").agg(F.sum("count").alias("count"))


def fit_piece_model(
    counts: DataFrame, vocabulary: PieceModel, iterations: int = EM_ITERATIONS
) -> PieceModel:
    """Fit the probabilities of a fixed vocabulary to the token counts using expectation maximisation (EM)."""
    trie = PieceTrie(vocabulary.pieces)
    model = vocabulary
    prior = PRIOR_PIECES * np.exp(
        np.append(vocabulary.log_probs, vocabulary.end_log_prob)
    )
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, model=model, trie=trie)
        expected_counts = counts.filter("count > 0").mapInArrow(
            e_step, "piece long, uses double"
        )
        totals = (
            expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        weights = prior + np.bincount(
            totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(prior)
        )
        log_probs = np.log(weights / weights.sum())
        model = replace(
            model, log_probs=log_probs[:-1], end_log_prob=float(log_probs[-1])
        )
    return model


def select_frequent_tokens(tokens: DataFrame, max_tokens: int) -> DataFrame:
    """Select approximately the most frequent short tokens, at most `max_tokens`, without a single-task sort.

    The threshold comes from a log-scale histogram of the counts, which has at most a few hundred bins at any
    corpus size. Tokens in the threshold bin are sampled by hash to fill the remaining quota.
    """
    short_tokens = tokens.filter(F.length("token") <= FREQUENT_WORD_BYTES)
    bin_id = F.floor(F.log2(F.col("count") + 1) * HISTOGRAM_BINS_PER_DOUBLING)
    remaining = max_tokens
    for threshold, size in sorted(
        short_tokens.groupBy(bin_id).count().collect(), reverse=True
    ):
        if size > remaining:
            sampled = short_tokens.filter(
                (bin_id == threshold)
                & (F.pmod(F.xxhash64("token"), F.lit(size)) < remaining)
            )
            return short_tokens.filter(bin_id > threshold).unionByName(
                sampled.limit(remaining)
            )
        remaining -= size
    return short_tokens


def _sum_token_scores(
    texts: DataFrame, token_scores: DataFrame, frequent_words: int
) -> DataFrame:
    """Sum token scores per text. Frequent tokens are looked up map-side; each rare token is shuffled once per text."""
    frequent = select_frequent_tokens(token_scores, frequent_words).toArrow()
    partial_sums = texts.mapInArrow(
        partial(_sum_frequent_token_scores, frequent=frequent),
        f"{SCORES_SCHEMA}, {RARE_TOKENS_SCHEMA}",
    )
    partial_scores = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    rare_scores = join_skewed(
        partial_scores.select("row", F.inline("rare")), token_scores, ["token"]
    )
    sum_exprs = (F.sum(F.col(name) * F.col("uses")).alias(name) for name in SUM_COLUMNS)
    rare_sums = rare_scores.groupBy("row").agg(F.struct(*sum_exprs).alias("rest"))
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in SUM_COLUMNS
    }
    return (
        partial_scores.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one EOS token per text, and the index of each token's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    tokens = pa.concat_arrays([words.filter(is_word), pa.repeat(EOS_TOKEN, len(texts))])
    return tokens, np.append(
        word_lists.value_parent_indices().filter(is_word), np.arange(len(texts))
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", TEXT_BYTES_AT_ONCE):
        tokens, text_idx = _tokenize(batch["text"])
        encoded = tokens.dictionary_encode()
        train_token_ids = encoded.indices.to_numpy()[
            ~batch["held_out"].to_numpy(False)[text_idx]
        ]
        counts = np.bincount(train_token_ids, minlength=len(encoded.dictionary))
        yield pa.record_batch({"token": encoded.dictionary, "count": counts})


def _build_lattices(
    batches: Iterator[pa.RecordBatch], model: PieceModel, trie: PieceTrie
) -> Iterator[tuple[pa.RecordBatch, Lattice, np.ndarray]]:
    """Yield each token batch with its lattice and an EOS mask. Lattice results are not valid for the EOS token."""
    for batch in split_batches_by_size(batches, "token", WORD_BYTES_AT_ONCE):
        data, offsets = flatten_to_bytes(
            pc.binary_replace_slice(batch["token"], 0, 0, " ")
        )
        yield batch, Lattice(trie, model.log_probs, data, offsets), np.diff(
            offsets
        ) == 1


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: PieceModel, trie: PieceTrie
) -> Iterator[pa.RecordBatch]:
    """Compute the expected piece counts for one partition. The id after the last piece represents EOS."""
    expected = np.zeros(len(model.pieces) + 1)
    for batch, lattice, is_eos in _build_lattices(batches, model, trie):
        counts = batch["count"].to_numpy()
        expected += np.append(
            lattice.expected_counts(counts * ~is_eos), counts[is_eos].sum()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
    )


def _score_tokens(
    batches: Iterator[pa.RecordBatch], model: PieceModel, trie: PieceTrie
) -> Iterator[pa.RecordBatch]:
    for batch, lattice, is_eos in _build_lattices(batches, model, trie):
        scores = np.where(
            is_eos, model.end_log_prob, lattice.log_likelihoods()
        ) / math.log(10)
        yield batch.append_column("score", pa.array(scores))


def _sum_frequent_token_scores(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    lookups = {name: np.append(frequent[name].to_numpy(), 0) for name in SUM_COLUMNS}
    for batch in split_batches_by_size(batches, "text", TEXT_BYTES_AT_ONCE):
        tokens, text_idx = _tokenize(batch["text"])
        token_idx = pc.index_in(tokens, frequent["token"]).fill_null(-1).to_numpy()
        sums = {
            name: np.bincount(text_idx, values[token_idx]).astype(values.dtype)
            for name, values in lookups.items()
        }
        rare_counts = _count_tokens_per_text(
            tokens.filter(token_idx < 0), text_idx[token_idx < 0], len(batch)
        )
        doc_columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.bincount(text_idx),
        }
        yield pa.record_batch(doc_columns | sums | {"rare": rare_counts})


def _count_tokens_per_text(
    tokens: pa.Array, text_idx: np.ndarray, n_texts: int
) -> pa.Array:
    """Return the distinct tokens and their counts for each of the `n_texts` texts."""
    encoded = tokens.dictionary_encode()
    n_distinct = max(len(encoded.dictionary), 1)
    pair_keys, counts = np.unique(
        text_idx * n_distinct + encoded.indices.to_numpy(), return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(pair_keys % n_distinct), counts], ["token", "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_keys // n_distinct, np.arange(n_texts + 1)), entries
    )
