"""Quality rule ledger: rules are evaluated once into a bitmask, which policies and ablations read instead of the text."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.measures import measure

# Failure condition for each rule. A rule's position determines its bit, and stored ledgers depend on that order:
# append new rules at the end, and add a new rule instead of changing a threshold.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > word_chars - n_non_letters",
    "few_letters": "2 * n_non_letters > word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "small_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    "short": "n_words < 50",
    "some_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "unfinished_lines": "100 * n_closed_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules, all of which a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)

    def broken(self) -> Column:
        """Return the bitmask of this policy's rules that a ledger row fails."""
        return F.col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes. The query fails if the row predates one of the policy's rules."""
        all_rules_evaluated = F.col("evaluated").bitwiseAND(self.mask) == self.mask
        stale_ledger_error = F.raise_error(
            f"The ledger lacks a rule of policy {self.version}; build it again."
        )
        return F.when(all_rules_evaluated, self.broken() == 0).otherwise(
            stale_ledger_error
        )


BASE_POLICY = Policy(1, ("few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
        "small_vocabulary",
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, "short", "some_repeated_lines", "unfinished_lines")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Build a ledger for storage: each input row's `doc_id`, metrics, and `evaluated` and `failures` bitmasks.

    Null or empty text scores 0 on every metric and fails for too few words. A value exactly at a
    threshold passes. Texts are never truncated and rows are evaluated independently, so null ids and duplicate
    rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    return _add_rule_bitmasks(measure(docs, "doc_id"))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `policy_version`, the `kept` flag, and the names of the policy's `failed_rules`."""
    failed_rules = F.array_compact(
        F.array(*(F.when(_fails_rule(RULE_BITS[name]), name) for name in policy.rules))
    )
    return ledger.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": failed_rules.cast("array<string>"),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass the policy, with all their columns."""
    return (
        _add_rule_bitmasks(measure(docs, F.struct("*").alias("row")))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each `rule` within each `policy_version`, without rereading the texts.

    `failing_docs` counts documents that fail the rule. `regained_docs` and `regained_words` count what dropping it
    would keep on top of the policy's `kept_docs`. `implied` is the bitmask of rules that every failing document fails.
    An empty ledger produces empty output.
    """
    mask_counts = ledger.groupBy("evaluated", "failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_outcomes = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            policy.keeps().alias("kept"),
            _fails_rule(RULE_BITS[name]).alias("fails"),
            (policy.broken() == RULE_BITS[name]).alias("fails_alone"),
        )
        for policy in policies
        for name in policy.rules
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(F.when(F.col(condition_col), F.col(value_col)).otherwise(0))

    return (
        mask_counts.select("*", F.inline(F.array(*rule_outcomes)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", "kept").alias("kept_docs"),
            sum_if("docs", "fails").alias("failing_docs"),
            sum_if("docs", "fails_alone").alias("regained_docs"),
            sum_if("words", "fails_alone").alias("regained_words"),
            F.bit_and(F.when(F.col("fails"), F.col("failures"))).alias("implied"),
        )
    )


def _add_rule_bitmasks(metrics: DataFrame) -> DataFrame:
    bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    evaluated_mask = F.lit(sum(RULE_BITS.values())).cast("long")
    return metrics.withColumns(
        {"evaluated": evaluated_mask, "failures": reduce(Column.bitwiseOR, bits)}
    )


def _fails_rule(bit: int) -> Column:
    return F.col("failures").bitwiseAND(bit) != 0
