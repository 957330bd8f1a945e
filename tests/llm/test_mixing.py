"""Tests for temperature-based source weights and the resulting token budgets."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from rungwise.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.texts import (
    assert_extra_columns_unchanged,
    make_documents_df,
    random_text,
)
from tests.support import make_df

AVAILABLE_COUNTS = np.array([900_000, 90_000, 9_000, 1_000])


def weights_for(spark, target):
    token_counts = make_df(
        spark, "source int, tokens long", enumerate(AVAILABLE_COUNTS.tolist())
    )
    rows = compute_source_weights(token_counts, target).orderBy("source").collect()
    weights = np.array([row.weight for row in rows])
    scaled_counts = AVAILABLE_COUNTS ** rows[0].exponent
    assert weights == pytest.approx(scaled_counts / scaled_counts.sum())
    return weights


def test_exponent_meets_target_entropy(spark):
    weights = weights_for(spark, MixTarget(entropy=0.7, max_epochs=1000))
    assert -(weights * np.log(weights)).sum() == pytest.approx(
        0.7 * np.log(4), rel=1e-5
    )


def test_max_epochs_caps_upsampling(spark):
    weights = weights_for(spark, MixTarget(max_epochs=5, size=2))
    assert 4.999 < (2 * weights * AVAILABLE_COUNTS.sum() / AVAILABLE_COUNTS).max() <= 5


def test_keeps_source_proportions_when_target_entropy_is_already_met(spark):
    assert weights_for(spark, MixTarget(entropy=0.1)) == pytest.approx(
        AVAILABLE_COUNTS / AVAILABLE_COUNTS.sum()
    )


def test_fills_token_budgets_with_full_epochs_and_one_partial_epoch(spark, either_way):
    rng = Random(6)
    sources = ["large"] * 600 + ["small"] * 20 + [None] * 60
    rows = [
        (i, random_text(rng, rng.randint(1, 30)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(None, None, "small"), (700, "", "small"), (701, " ", "wordless")]
    mixed = mix_sources(
        make_documents_df(spark, rows), MixTarget(max_epochs=3.5)
    ).collect()
    assert_extra_columns_unchanged(mixed)

    total_tokens = sum(len((text or "").split()) for _, text, _ in rows)
    by_source = defaultdict(list)
    for row in mixed:
        by_source[row.source].append(row)
    assert set(by_source) == set(sources)
    for source, source_rows in by_source.items():
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_rows[0].weight * total_tokens, abs=16
        )
        occurrences = Counter(row.doc_id for row in source_rows)
        counts = [
            occurrences[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.progress < 0.5
        )
        assert first_half_tokens == pytest.approx(
            source_rows[0].weight * total_tokens / 2, rel=0.2
        )
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert max(row.epoch for row in by_source["small"]) == 3


def test_single_source_keeps_all_rows_including_duplicates_and_long_documents(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, "word " * 200_000, "s"),
        (3, None, "s"),
    ]
    mixed = mix_sources(make_documents_df(spark, rows)).select(
        "doc_id", "n_tokens", "epoch"
    )
    assert sorted(map(tuple, mixed.collect())) == [
        (1, 2, 0),
        (1, 2, 0),
        (2, 200_000, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []


def test_rejects_mix_size_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, size=3)
