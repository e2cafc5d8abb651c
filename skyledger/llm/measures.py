"""Text metrics computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.samples import bind_once
from skyledger.llm.corpus import NON_WHITESPACE, null_to_empty, split_words

SYMBOLS = "[#*$%&|<>]"
SENTENCE_END = r"""[.!?…。！？]["'”»)]?[\x20\x09-\x0D]*\z"""
REPEAT_WINDOW = 8


def measure(docs: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Return each row's `passthrough_columns` and metrics for its full `text`. All metrics are 0 for null text.

    The metrics are `n_words` and `n_distinct_words`; `word_chars` (code points in words) and its subsets
    `n_symbols`, `n_capitals` and `n_non_letters`; `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an
    earlier line) and `n_closed_lines` (lines ending in terminal punctuation); and `n_repeat_words` (words
    covered by eight-word windows that occur more than once).
    """
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
    residual_chars = F.regexp_replace(text, "[a-z ]+", "")
    parts = F.struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        residual_chars.alias("marks"),
    )
    counts = bind_once(
        parts,
        lambda fields: _compute_text_counts(
            fields["words"], fields["lines"], fields["marks"]
        ),
    )
    # Emit the counts through a generator so Catalyst does not copy them into each downstream filter and projection.
    return docs.select(*passthrough_columns, F.inline(F.array(counts)))


def _compute_text_counts(
    words: Column, lines: Column, residual_chars: Column
) -> Column:
    """Build the metrics struct. `residual_chars` is the text without a-z and spaces, to speed up the regex counts."""
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(residual_chars, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(residual_chars, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            residual_chars, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_closed_lines": F.size(
            F.filter(lines, lambda line: line.rlike(SENTENCE_END))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash pre-check lets most texts skip the sort and exact comparison."""
    hashes = _sliding_windows(
        F.transform(words, lambda word: F.xxhash64(word)), REPEAT_WINDOW, F.xxhash64
    )
    has_repeats = bind_once(
        hashes, lambda values: F.size(F.array_distinct(values)) < F.size(values)
    )
    ngrams = _sliding_windows(
        words, REPEAT_WINDOW, lambda left, right: F.concat_ws(" ", left, right)
    )
    windows = F.transform(
        ngrams, lambda ngram, start: F.struct(ngram.alias("words"), start.alias("at"))
    )
    return F.when(
        has_repeats,
        bind_once(
            bind_once(F.sort_array(windows), _find_repeated_window_starts),
            _count_covered_words,
        ),
    ).otherwise(0)


def _sliding_windows(
    items: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window by recursively combining its two halves. `width` must be a power of two."""
    if width == 1:
        return items

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width // 2, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, width // 2 + 1, count),
            lambda a, b: combine(a, b),
        )

    return bind_once(_sliding_windows(items, width // 2, combine), combine_halves)


def _find_repeated_window_starts(ordered: Column) -> Column:
    def equals_neighbour(window: Column, i: Column) -> Column:
        before = F.get(ordered, i - 1)
        after = F.get(ordered, i + 1)
        return window["words"].eqNullSafe(before["words"]) | window["words"].eqNullSafe(
            after["words"]
        )

    return F.sort_array(
        F.transform(F.filter(ordered, equals_neighbour), lambda window: window["at"])
    )


def _count_covered_words(starts: Column) -> Column:
    covered_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(covered_counts, F.lit(0), lambda total, count: total + count)
