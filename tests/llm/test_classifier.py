from __future__ import annotations

import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm.classifier import FEATURES, fit_discriminant, extract_text_features
from skyledger.llm.queries import quality_scores
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    records,
    sample_rows,
    create_df_from_tuples,
    collect_tuples,
)

LABELLED_FIELDS = {"label": pa.int32(), "features": pa.list_(pa.float64())}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_log_odds_match_gaussian_densities_with_shrinkage(spark):
    rng, dim = np.random.default_rng(1), len(FEATURES)
    class_samples = [
        rng.normal(size=(num_rows, dim)) @ rng.normal(size=(dim, dim))
        for num_rows in (60, 140)
    ]
    points = np.vstack(class_samples)
    rows = [
        (label, point)
        for label, samples in enumerate(class_samples)
        for point in samples.tolist()
    ]
    model = fit_discriminant(
        create_df_from_tuples(
            spark, [*rows, (None, rows[0][1]), (7, rows[0][1])], LABELLED_FIELDS
        ),
        0.2,
        0.05,
    )

    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.3 * covariances[0] + 0.7 * covariances[1]
    log_densities = []
    for samples, class_cov in zip(class_samples, covariances):
        shrunk_cov = 0.95 * (0.8 * class_cov + 0.2 * pooled_cov) + 0.05 * np.diag(
            points.var(axis=0)
        )
        deviations = points - samples.mean(axis=0)
        distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        log_densities.append(
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    actual = [
        row["log_odds"]
        for row in records(
            model.score(create_df_from_tuples(spark, rows, LABELLED_FIELDS))
        )
    ]
    assert actual == pytest.approx(log_densities[1] - log_densities[0])


def test_handles_edge_case_rows_and_degenerate_training_sets(spark):
    features_df = spark.createDataFrame(
        extract_text_features(
            create_documents_df(spark, make_edge_case_rows())
        ).toArrow()
    )
    train_df = features_df.filter("doc_id IN (902, 906)").withColumn(
        "label", (F.col("doc_id") == 906).cast("int")
    )
    scores = collect_tuples(
        fit_discriminant(train_df).score(features_df), "doc_id", "score"
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902] < 0.5 < dict(scores)[906]

    for condition, prior, predicted in (("label = 0", 1 / 3, 0), ("false", 1 / 2, 1)):
        model = fit_discriminant(train_df.filter(condition))
        assert [*{*collect_tuples(model.score(features_df), "score", "predicted")}] == [
            (pytest.approx(prior), predicted)
        ]
    assert not records(
        model.score(extract_text_features(create_documents_df(spark, [])))
    )


def test_quality_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = records(quality_scores(spark, sample_dir).orderBy("doc_id"))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in scored)
    for label in (0, 1):
        predicted = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0

    flipped_labels = pa.array(
        [label ^ is_held_out(doc_id) for doc_id, label in labels.items()], pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    rescored = records(quality_scores(spark, str(tmp_path)).orderBy("doc_id"))
    assert [row["log_odds"] for row in rescored] == pytest.approx(
        [row["log_odds"] for row in scored]
    )
