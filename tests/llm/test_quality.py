"""Tests for the additive model and the quality classifier built on it."""

from random import Random
from zlib import crc32

import numpy as np

from rungwise.llm.additive import fit_additive_model
from rungwise.llm.corpus import sample_labelled_docs
from rungwise.llm.jobs import quality_scores
from rungwise.llm.quality import quality_score, train_quality_model
from tests.llm.texts import make_documents_df, random_text
from tests.support import evaluate, make_df, read_stored_rows, values

LABELS_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_learn_interaction_that_main_effects_miss():
    features = np.random.default_rng(1).normal(size=(3000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[2000:]) >= 0.5) == labels[2000:])

    baseline, pairwise = (
        fit_additive_model(features[:2000], labels[:2000], pairs=n) for n in (0, 1)
    )
    assert [term for term in pairwise.tables if len(term) == 2] == [(1, 3)]
    assert held_out_accuracy(baseline) < 0.6 and held_out_accuracy(pairwise) > 0.95


def test_main_effect_learns_non_monotonic_shape():
    features = np.linspace(-3, 3, 600)[:, None]
    model = fit_additive_model(features, (np.abs(features[:, 0]) < 1).astype(int))
    assert (model.probabilities(np.array([[-9], [0], [9]])) > 0.5).tolist() == [
        False,
        True,
        False,
    ]


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = Random(2)
    rows = [
        (i, random_text(rng, 50) if i % 2 else "$$$ " * (20 + i)) for i in range(60)
    ]
    rows += [(60, None), (61, ""), (None, "no id"), rows[0]]
    labels = [(i, i % 2) for i in range(61)] + [(61, None), (None, 1), (0, 0), (99, 1)]
    model = train_quality_model(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    texts = random_text(rng, 60), "$$$ " * 300_000, None, ""
    good_score, junk_score, null_score, empty_score = evaluate(
        spark, lambda text: quality_score(text, model), *texts
    )
    assert good_score > 0.9 and junk_score < 0.1 and 0 < null_score == empty_score < 1


def test_score_is_one_half_without_training_data(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert evaluate(spark, lambda text: quality_score(text, model), "anything") == [0.5]


def test_sample_fills_limit_and_ignores_labels_without_documents(spark):
    docs = make_documents_df(spark, [(i, "text") for i in range(50)])
    labels = make_df(spark, LABELS_SCHEMA, [(i, 1) for i in range(500)])
    assert (
        len(set(values(sample_labelled_docs(docs, labels, "quality", 20), "doc_id")))
        == 20
    )


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    scores = {
        row.doc_id: row for row in quality_scores(spark, data_root / "sf0.01").collect()
    }
    assert len(scores) == len(read_stored_rows(data_root / "sf0.01", "documents"))
    assert all(row.held_out == (crc32(b"%d" % i) % 3 == 1) for i, row in scores.items())
    labels = read_stored_rows(data_root / "sf0.01", "labels")
    labels = [row for row in labels if scores[row["doc_id"]].held_out]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in labels])
        > 0.97
    )
