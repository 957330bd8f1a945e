"""Tests for ordinal regression and toxicity grading. The insults are invented words."""

from random import Random

import numpy as np
import pytest

from rungwise.llm.jobs import toxicity_grades
from rungwise.llm.ordinal import SparseRows, fit_ordinal
from rungwise.llm.toxicity import drop_toxic, train_severity_model, with_severity
from tests.llm.texts import (
    assert_extra_columns_unchanged,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import make_df, read_stored_rows, values

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["", "grumbet", "zorbnik", "flerghast"]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.random((20_000, 4)) < 0.4
    weights, thresholds = [2, 1, 0, 3], [1, 2.5, 4.5]
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), np.ones(dense.sum()), len(dense))
    fitted = fit_ordinal(features, grades, levels=4, penalties=np.zeros(4))
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    suffixes = ["", "s", "ish", "ing", "ed"]
    rows = [
        (i, f"{random_text(rng, 40)} {INSULTS[i % 4]}{rng.choice(suffixes)}.")
        for i in range(400)
    ]
    labels = [(i, i % 4) for i in range(401)] + [(401, None), (None, 3), (1, 1)]
    docs_df = make_documents_df(
        spark, [*rows, rows[1], (400, None), (401, ""), (None, "no id")]
    )
    return train_severity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))


def test_grades_generalize_to_unseen_word_forms(spark, model):
    rows = [
        (grade, f"Kami, {insult.upper()}ful!") for grade, insult in enumerate(INSULTS)
    ]
    predictions = values(
        with_severity(make_documents_df(spark, rows), model),
        "doc_id",
        "grade",
        "severity",
    )
    assert predictions == [
        (grade, grade, pytest.approx(grade, abs=0.3)) for grade in range(4)
    ]
    assert model.thresholds == sorted(model.thresholds)


def test_drops_long_text_ending_in_insult_and_keeps_edge_case_rows(spark, model):
    long_text = random_text(Random(3), 100_000)
    rows = [
        (1, f"{long_text} zorbniks"),
        (2, long_text),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "ka"),
    ]
    clean_rows = drop_toxic(
        make_documents_df(spark, rows).withColumnRenamed("source", "toxic"), model
    ).collect()
    assert sorted(row.doc_id or 0 for row in clean_rows) == [0, 2, 3, 4, 4]
    assert_extra_columns_unchanged(clean_rows)


def test_toxic_near_duplicates_do_not_dominate_feature_selection(spark):
    rng = Random(4)
    base_text = f"{random_text(rng, 300)} grumbet"
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(80)]
    texts += [f"{random_text(rng, 40)} zorbnik" for _ in range(20)]
    texts += [random_text(rng, 40) for _ in range(200)]
    labels_df = make_df(spark, LABELS_SCHEMA, [(i, int(i < 100)) for i in range(300)])
    model = train_severity_model(
        make_documents_df(spark, enumerate(texts)), labels_df, max_terms=50
    )
    assert "zorbnik" in model.weights


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = train_severity_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert values(
        with_severity(make_documents_df(spark, [(1, "zorbnik")]), model), "toxic"
    ) == [(False,)]
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


def test_job_has_high_recall_and_low_false_positive_rate_on_held_out_data(
    spark, data_root
):
    predictions = {
        row.doc_id: row for row in toxicity_grades(spark, data_root / "sf0.1").collect()
    }
    labels = [
        r
        for r in read_stored_rows(data_root / "sf0.1", "labels")
        if predictions[r["doc_id"]].held_out
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                predictions[row["doc_id"]].toxic
                for row in labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.01
    assert {row.grade for row in predictions.values()} == {0, 1, 2, 3}
