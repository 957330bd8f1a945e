"""End-to-end tests of the corpus pipeline on sample text and synthetic test cases."""

from random import Random

import pytest

import corpus_pipeline
from rungwise.sources.scratch import materialize_to_parquet
from tests.llm.texts import (
    assert_extra_columns_unchanged,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import read_stored_rows


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_to_parquet(stage(spark, docs, data_dir))
        assert name == corpus_pipeline.STAGES[-1][0] or result.dtypes == docs.dtypes
        docs, results[name] = result, result.collect()
    return results


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    toxic_text = " ".join(
        texts[r["doc_id"]] for r in read_stored_rows(data_dir, "labels") if r["toxic"]
    )
    rng = Random(1)
    original = random_text(rng, 300)
    passage = random_text(rng, 60)
    rows = [
        (1, toxic_text),
        (2, original),
        (3, original),
        (4, apply_random_edits(rng, original, 2)),
    ]
    rows += [
        (5, f"{random_text(rng, 99)} {passage}"),
        (6, f"<{passage}>"),
        (7, None),
        (None, ""),
    ]
    rows = [(*row, "small") for row in rows]
    rows += [(i, random_text(rng, 99), "large") for i in range(10, 60)]
    results = run_stages(spark, make_documents_df(spark, rows), data_dir)
    ids = {name: [row.doc_id for row in result] for name, result in results.items()}

    assert {row[0] for row in rows} - set(ids["toxicity"]) == {1}
    assert set(ids["toxicity"]) - set(ids["near_duplicates"]) == {3, 4}
    before, after = (
        {(row.doc_id, row.text) for row in results[name]}
        for name in ("near_duplicates", "repeated_passages")
    )
    assert len(after) == len(before) and after - before == {(6, "<>")}
    assert set(ids["source_mix"]) < set(ids["repeated_passages"])
    assert_extra_columns_unchanged(results["source_mix"])
    assert sorted(ids["tokens"], key=repr) == sorted(ids["source_mix"], key=repr)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in results["tokens"]
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    assert not any(run_stages(spark, make_documents_df(spark, []), data_dir).values())
