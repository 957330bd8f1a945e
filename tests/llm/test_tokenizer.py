"""Tests that chunked encoding matches tiktoken and decoding restores the original bytes."""

import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rungwise.llm.__main__ import main
from rungwise.llm.jobs import RANK_FILE, load_multilingual_tokenizer
from rungwise.llm.tokenizer import PATTERN, SAFE_BOUNDARY, Codec, read_ranks
from rungwise.llm.words import split_chunks
from tests.llm.texts import random_text
from tests.support import make_df, read_stored_rows, values

edge_case_texts = st.text("as'l1 \n\t\x1c 　.!水。é😀", max_size=60)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def choppy(ranks):
    return Codec(ranks, chunk_chars=2)


@given(edge_case_texts)
@settings(deadline=None, database=None, max_examples=500)
def test_splitting_at_safe_boundaries_preserves_regex_matches(text):
    chunks = split_chunks(text, SAFE_BOUNDARY, 1)
    matches = [match for chunk in chunks for match in regex.findall(PATTERN, chunk)]
    assert matches == regex.findall(PATTERN, text)


@given(edge_case_texts)
@settings(deadline=None, database=None, max_examples=300)
def test_chunking_preserves_token_ids(plain, choppy, text):
    ids, decoded = choppy.round_trip(text)
    assert (ids.tolist(), decoded) == (plain.encode_ordinary(text), text.encode())


def test_whitespace_run_too_long_for_tiktoken_round_trips(ranks):
    text = "a" + " " * 1_500_000 + "b"
    assert Codec(ranks, 1 << 15).round_trip(text)[1] == text.encode()


def test_column_functions_encode_and_decode_edge_case_texts(spark, plain):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\x00",
        "twice",
        "twice",
        random_text(Random(1), 30_000),
        "𝔘",
    ]
    tokenizer = load_multilingual_tokenizer()
    encoded_df = make_df(spark, "text string", zip(texts)).select(
        tokenizer.encode("text").alias("ids")
    )
    decoded_df = encoded_df.select(
        "ids", tokenizer.decode("ids"), tokenizer.decode(F.slice("ids", 1, 1))
    )
    ids, decoded, first_tokens = zip(*decoded_df.collect())
    assert list(ids) == [plain.encode_ordinary(text or "") for text in texts]
    assert list(decoded) == [(text or "").encode() for text in texts]
    assert 0 < len(first_tokens[-1]) < 4 and texts[-1].encode().startswith(
        first_tokens[-1]
    )
    assert encoded_df.limit(0).collect() == []


def test_cli_job_writes_token_counts_and_digests(spark, data_root, plain, tmp_path):
    expected = []
    for row in read_stored_rows(data_root / "sf0.001", "documents"):
        ids = plain.encode_ordinary(row["text"])
        texts = ",".join(map(str, ids)), row["text"]
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    main(
        [
            "token_round_trip",
            f"--data={data_root}/sf0.001",
            f"--output={tmp_path}/tokens",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/tokens")
    assert values(result_df, *result_df.columns) == sorted(expected)
