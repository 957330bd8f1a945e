"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column

from rungwise.functions.columns import ColumnOrName
from rungwise.llm.arrays import map_values
from rungwise.llm.corpus import sanitize_text
from rungwise.llm.words import split_chunks

# Pre-tokenization pattern used to train the rank files. Each match is encoded independently.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunk boundaries that no PATTERN match or lookahead crosses: the start of whitespace, and
# punctuation after a letter or digit. Narrow character classes keep this stable across Unicode
# versions.
SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-z一-龥ぁ-ゔ])[!-/:-@、。，]"
)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read the token-to-id mapping from a file with one Base64 token and its rank per line."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """Encodes and decodes individual texts. Each task builds the tiktoken encodings lazily."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(PATTERN)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_chunks(self, text: str) -> Iterator[list[int]]:
        for chunk in split_chunks(text, SAFE_BOUNDARY, self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                yield self._splitting.encode_ordinary(chunk)
            else:
                # tiktoken's pre-tokenizer overflows the stack on very long runs of whitespace.
                for match in regex.finditer(PATTERN, chunk):
                    yield self._whole.encode_ordinary(match[0])

    def encode(self, text: str) -> np.ndarray:
        parts = [np.array(ids, np.int32) for ids in self._encode_chunks(text)]
        return np.concatenate(parts) if parts else np.empty(0, np.int32)

    def decode(self, ids: list[int] | None) -> bytes:
        return self._splitting.decode_bytes(ids or [])

    def round_trip(self, text: str) -> tuple[np.ndarray, bytes]:
        ids, step = self.encode(text), self._chunk_chars
        parts = (
            self.decode(ids[i : i + step].tolist()) for i in range(0, len(ids), step)
        )
        return ids, b"".join(parts)


class BytePairTokenizer:
    """BPE column functions for one vocabulary. Only the driver needs access to the rank file.

    Special tokens are treated as ordinary text. Null text is treated as empty, and null ids decode
    to empty bytes. Long texts are encoded in chunks of about ``chunk_chars``, which bounds memory
    usage without changing the token ids. Rows are processed independently, with no shuffle.
    """

    def __init__(self, rank_file: str | Path, chunk_chars: int = 1 << 15):
        self._codec = Codec(read_ranks(rank_file), chunk_chars)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids."""
        return map_values(sanitize_text(text), self._codec.encode, "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Fails on unknown ids."""
        return map_values(ids, self._codec.decode, "binary")

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        return map_values(
            sanitize_text(text),
            self._codec.round_trip,
            "ids array<int>, decoded binary",
        )
