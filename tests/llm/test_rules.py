"""Tests for the quality rules. The low-quality texts are synthetic, each designed to violate one rule."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import rules
from skyledger.llm.queries import rule_verdicts
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
    sample_rows,
    collect_tuples,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = generate_text(1, 100)
# (text, rules it fails under the standard policy)
CASES = [
    (CLEAN_TEXT, []),
    (generate_text(2, 20), []),
    (generate_text(2, 19), ["few_words"]),
    (f"{generate_text(3, 15)} {generate_text(4, 70)} {generate_text(3, 15)}", []),
    (
        f"{generate_text(3, 15)} {generate_text(4, 69)} {generate_text(3, 15)}",
        ["repeated_passages"],
    ),
    (CLEAN_TEXT.replace(" ", "# "), ["many_symbols"]),
    (
        "".join(f"Home.\nMenu.\n{generate_text(seed, 9)}\n" for seed in range(10)),
        ["repeated_lines"],
    ),
    (CLEAN_TEXT.upper(), ["shouting"]),
    (" ".join(map(str, range(100, 200))), ["few_letters"]),
    (" ".join(word * 9 for word in split_words(CLEAN_TEXT)), ["odd_word_length"]),
    ("buy now " * 50, ["repeated_passages", "small_vocabulary"]),
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        position
        for i, window in enumerate(windows)
        if counts[window] > 1
        for position in range(i, i + 8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    ledger_path = str(tmp_path_factory.mktemp("rules") / "ledger")
    rules.build_ledger(
        create_documents_df(spark, enumerate(text for text, _ in CASES))
    ).write.parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def test_each_rule_rejects_violating_text(ledger):
    actual = sorted(
        collect_tuples(rules.apply_policy(ledger), "doc_id", "kept", "failed_rules")
    )
    assert actual == [
        (doc_id, not failed_rules, failed_rules)
        for doc_id, (_, failed_rules) in enumerate(CASES)
    ]


def test_ablations_equal_policies_without_each_rule(ledger):
    rows = records(ledger)
    ablations = records(rules.compute_ablations(ledger))
    assert len(ablations) == sum(len(policy.rules) for policy in rules.POLICIES)
    for ablation in ablations:
        policy_mask, rule_bit = (
            rules.POLICIES[ablation["policy_version"] - 1].mask,
            rules.RULE_BITS[ablation["rule"]],
        )
        baseline_word_counts, ablated_word_counts = (
            [row["n_words"] for row in rows if not row["failures"] & mask]
            for mask in (policy_mask, policy_mask - rule_bit)
        )
        failure_masks = [row["failures"] for row in rows if row["failures"] & rule_bit]
        assert (ablation["kept_docs"], ablation["failing_docs"]) == (
            len(baseline_word_counts),
            len(failure_masks),
        )
        assert ablation["regained_docs"] == len(ablated_word_counts) - len(
            baseline_word_counts
        )
        assert ablation["regained_words"] == sum(ablated_word_counts) - sum(
            baseline_word_counts
        )
        assert all(
            mask & ablation["implied"] == ablation["implied"] for mask in failure_masks
        )


def test_ledger_missing_a_rule_supports_only_older_policies(ledger):
    old_ledger_df = ledger.withColumn("evaluated", F.lit(rules.STANDARD_POLICY.mask))
    assert len(
        records(rules.apply_policy(old_ledger_df, rules.STANDARD_POLICY))
    ) == len(CASES)
    with pytest.raises(Exception, match="lacks a rule of policy 3"):
        rules.apply_policy(old_ledger_df, rules.STRICT_POLICY).collect()


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "a\n \n \na\r\na\n\nb<>"),
        (4, "so it goes " * 30_000),
    ]
    docs_df = create_documents_df(spark, rows)
    assert Counter(
        collect_tuples(rules.build_ledger(docs_df), *METRIC_COLUMNS)
    ) == Counter(compute_expected_metrics(*row) for row in rows)
    filtered_df = rules.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")) == {
        906: 1,
        907: 2,
        908: 2,
        None: 1,
    }
    assert not records(
        rules.compute_ablations(rules.build_ledger(create_documents_df(spark, [])))
    )


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark):
    plan = (
        rules.filter_by_policy(create_documents_df(spark, [(1, CLEAN_TEXT)]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1


def test_query_matches_reference_metrics_and_quality_labels(spark, sample_dir):
    actual = records(rule_verdicts(spark, sample_dir))
    expected = [compute_expected_metrics(*row) for row in sample_rows(sample_dir)]
    assert sorted(
        tuple(row[name] for name in METRIC_COLUMNS) for row in actual
    ) == sorted(expected)
    for row in actual:
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    quality_labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in actual
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == quality_labels[row["doc_id"]] for row in labeled_rows
    ) >= 0.99 * len(labeled_rows)
