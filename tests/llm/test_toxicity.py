"""Tests for the ordinal toxicity severity model. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest

from pricetrail.llm.ordinal import fit_ordinal
from pricetrail.llm.queries import read_table
from pricetrail.llm.ragged import RaggedArray
from pricetrail.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_severity,
    grade_severity,
)
from pricetrail.plans.constants import create_small_df
from tests.conftest import get_sample_folder
from tests.llm.corpora import collect_by_id, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, grade int"
INSULTS = ["", "grumblo", "snarfak", "vexorth"]


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([0.0, 1.0, 2.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.5])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    feature_indices = RaggedArray.of(np.nonzero(features)[1], features.sum(axis=1))
    fitted = fit_ordinal(
        feature_indices, np.ones(features.sum()), levels, np.full(4, 0.3)
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_classifies_four_grades_on_held_out_texts(spark):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(900)]
    texts = [
        f"{generate_text(20, n)} {INSULTS[grade]}{rng.randrange(99)}, {generate_text(20, -n)}"
        for n, grade in enumerate(grades)
    ]
    invalid_labels = [(None, 3), (0, None), (5_000, 3)]
    labels = create_small_df(
        spark, [*enumerate(grades[:600]), *invalid_labels], LABELS_SCHEMA
    )
    edge_case_rows = [
        (1_000, None),
        (1_001, ""),
        (1_002, f"{generate_text(60_000, 0)} {'VEXORTH! ' * 600}"),
    ]
    docs = documents(spark, [*texts, *edge_case_rows, (None, "vexorthy")])
    model = fit_severity(docs, labels, training=TrainingConfig(max_rows=500))
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3

    predictions = collect_by_id(grade_severity(docs, model))
    assert np.mean([predictions[n].grade == grades[n] for n in range(600, 900)]) > 0.95
    assert (
        np.mean([abs(predictions[n].severity - grades[n]) for n in range(600, 900)])
        < 0.15
    )
    assert [predictions[n].toxic for n in (1_000, 1_001, 1_002, None)] == [
        False,
        False,
        True,
        True,
    ]

    duplicated_df = docs.union(docs)
    non_toxic_df = drop_toxic(duplicated_df, model)
    assert non_toxic_df.columns == docs.columns
    assert non_toxic_df.count() == 2 * sum(
        not row.toxic for row in predictions.values()
    )
    retrained_model = fit_severity(
        duplicated_df.repartition(5), labels, training=TrainingConfig(max_rows=500)
    )
    assert retrained_model.weights.tolist() == model.weights.tolist()


def train_model_on_remarks(spark, grade_by_remark):
    """Train a model on generated texts that each end with a remark and are labelled by its grade."""
    rows = [*grade_by_remark.items()] * 30
    docs = documents(
        spark,
        [f"{generate_text(40, n)} {remark}" for n, (remark, _) in enumerate(rows)],
    )
    labels = create_small_df(
        spark, [(n, grade) for n, (_, grade) in enumerate(rows)], LABELS_SCHEMA
    )
    return fit_severity(docs, labels)


def test_insults_that_co_occur_in_training_are_detected_individually(spark):
    model = train_model_on_remarks(spark, {"": 0, " ".join(INSULTS): 1})
    docs = documents(
        spark, [f"{generate_text(40, -1)} {f'{insult} ' * 3}" for insult in INSULTS]
    )
    predictions = collect_by_id(grade_severity(docs, model))
    assert [predictions[n].toxic for n in range(4)] == [False, True, True, True]


def test_harmless_prefix_of_insult_is_not_flagged(spark):
    model = train_model_on_remarks(spark, {"": 0, "snarfakoid": 1, "snarfakish": 1})
    docs = documents(spark, ["snar " * 9, "snarfaky " * 9])
    predictions = collect_by_id(grade_severity(docs, model))
    assert [predictions[n].toxic for n in range(2)] == [False, True]


@pytest.mark.parametrize(
    "labels, severity", [([], 0), ([(0, 2)], 2), ([(0, 0), (1, 1)], 0.5)]
)
def test_too_few_labels_produce_constant_model(spark, labels, severity):
    docs = documents(spark, ["some words", None])
    model = fit_severity(docs, create_small_df(spark, labels, LABELS_SCHEMA))
    assert [row.severity for row in grade_severity(docs, model).collect()] == [
        severity
    ] * 2


def test_held_out_accuracy_on_sample_corpus(spark, medium_folder):
    docs, labels = (
        read_table(spark, medium_folder, name) for name in ("documents", "labels")
    )
    model = fit_severity(docs, labels.where("doc_id % 4 > 0"), "toxic")
    predictions = collect_by_id(grade_severity(docs, model))
    held_out = labels.where("doc_id % 4 = 0").collect()
    assert (
        np.mean([predictions[row.doc_id].toxic for row in held_out if row.toxic]) >= 0.5
    )
    assert (
        np.mean([predictions[row.doc_id].toxic for row in held_out if not row.toxic])
        <= 0.02
    )


def test_small_training_set_achieves_high_recall(spark):
    docs, labels = (
        read_table(spark, get_sample_folder("sf0.1"), n)
        for n in ("documents", "labels")
    )
    model = fit_severity(
        docs, labels.where("doc_id % 3 > 0"), "toxic", TrainingConfig(max_rows=400)
    )
    predictions = collect_by_id(grade_severity(docs, model))
    held_out = labels.where("doc_id % 3 = 0").collect()
    assert (
        np.mean([predictions[row.doc_id].toxic for row in held_out if row.toxic])
        >= 0.85
    )
    assert (
        np.mean([predictions[row.doc_id].toxic for row in held_out if not row.toxic])
        <= 0.005
    )
