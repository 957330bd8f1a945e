"""Tests for suffix arrays, longest previous factors and repeated passage removal."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rungwise.llm.jobs import repeated_passages
from rungwise.llm.passages import remove_repeated_passages
from rungwise.llm.suffix_array import (
    longest_previous_factors,
    previous_smaller_indices,
    build_suffix_array,
)
from tests.llm.brute_force import bytes_outside, removed_spans
from tests.llm.texts import (
    assert_extra_columns_unchanged,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import read_stored_rows, values

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)


@given(st.lists(st.integers(0, 6), max_size=70))
@settings(deadline=None, database=None)
def test_previous_smaller_indices_finds_nearest_smaller_value(numbers):
    expected = [
        max((j for j in range(i) if numbers[j] < number), default=-1)
        for i, number in enumerate(numbers)
    ]
    assert previous_smaller_indices(np.array(numbers, int)).tolist() == expected


@given(
    st.lists(st.tuples(st.integers(0, 3), small_alphabet_bytes), max_size=5),
    st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_factors_are_longest_matches_in_earlier_documents(docs, depth):
    text = b"".join(data for _, data in docs)
    doc_ids = [
        doc_id if remaining >= depth else -1
        for doc_id, data in docs
        for remaining in range(len(data), 0, -1)
    ]
    windows = [text[i : i + depth] for i in range(len(text))]
    expected = [
        max(
            (
                len(commonprefix([window, other]))
                for other, other_id in zip(windows, doc_ids)
                if 0 <= other_id < doc_id
            ),
            default=0,
        )
        for window, doc_id in zip(windows, doc_ids)
    ]
    assert (
        longest_previous_factors(text, np.array(doc_ids, int), depth).tolist()
        == expected
    )


def test_suffix_array_is_sorted_when_text_is_too_long_for_packed_keys():
    text = bytes(Random(1).choices(b"ab", k=2**21 + 9))
    suffix_array, _ = build_suffix_array(text, 12)
    prefixes = [text[i : i + 12] for i in suffix_array[::500]]
    assert prefixes == sorted(prefixes)


def make_edge_case_corpus():
    rng = Random(3)
    base = random_text(rng, 300)
    passage = random_text(rng, 20)
    texts = [
        None,
        "",
        "short",
        "short",
        base,
        base,
        apply_random_edits(rng, base, 9),
        "ab" * 60_000,
    ]
    texts += [
        "x" + "ab" * 40_000,
        passage * 3,
        base[:30],
        base[30:60],
        "é" + base[:70] + "è",
    ]
    texts += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate_text = random_text(rng, 40)
    return [
        *rows,
        (900, duplicate_text),
        (900, duplicate_text),
        (900, base),
        (None, duplicate_text),
        (None, None),
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"block_bytes": 20_000, "shard_bytes": 4096},
        {"min_bytes": 9, "shard_bytes": 20_000},
    ],
    ids=["one block", "crowded anchors", "short windows"],
)
def test_removal_matches_brute_force(spark, sizes):
    rows = make_edge_case_corpus()
    result = remove_repeated_passages(make_documents_df(spark, rows), **sizes).collect()
    expected = [
        (doc_id, len((text or "").encode()), spans, bytes_outside(text, spans))
        for (doc_id, text), spans in zip(
            rows, removed_spans(rows, sizes.get("min_bytes", 50))
        )
    ]
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.removed)], bytes(r.kept_bytes))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_extra_columns_unchanged(result)


def test_text_preserves_partially_removed_multibyte_characters(spark):
    rows = [
        (1, "é" + "x" * 50 + "é"),
        (2, "ĩ" + "x" * 50 + "è"),
        (3, None),
        (4, "x" * 50),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows))
    assert values(result, "doc_id", "text", "kept_bytes")[1:] == [
        (2, "ĩè", b"\xc4\xa8"),
        (3, None, b""),
        (4, "", b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_matches_expected_digests_and_scans_sample_once(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(data_root / "sf0.001", "documents")
    ]
    expected = []
    for (doc_id, text), spans in zip(rows, removed_spans(rows, 50)):
        n_bytes = len(text.encode())
        kept_bytes = bytes_outside(text, spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    result = repeated_passages(spark, data_root / "sf0.001")
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
