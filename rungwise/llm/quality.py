"""Text quality classifier: an additive model over language-agnostic, document-level statistics."""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from rungwise.functions.columns import ColumnOrName, as_column
from rungwise.llm.additive import AdditiveModel, fit_additive_model
from rungwise.llm.arrays import map_values, limit_arrow_batch_size
from rungwise.llm.corpus import sample_labelled_docs
from rungwise.llm.shingles import distinct_shingles
from rungwise.llm.words import split_words, hash_words

# Uppercase letters, digits, common punctuation, exclamation and question marks, and other symbols.
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)
# np.bincount upcasts each byte to 64 bits, so long texts are counted in chunks to bound memory.
_COUNT_CHUNK_BYTES = 1 << 20


class TextStatistics(NamedTuple):
    """Model features. The field order must match the order of the model's tables."""

    log_words: float
    word_length: float
    short_words: float
    distinct_words: float
    commonest_word: float
    distinct_triples: float
    log_line_words: float
    distinct_lines: float
    distinct_line_bytes: float
    finished_lines: float
    capitals: float
    digits: float
    punctuation: float
    exclamations: float
    symbols: float


def _count_byte_classes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    counts = np.zeros(256)
    for start in range(0, len(data), _COUNT_CHUNK_BYTES):
        counts += np.bincount(data[start : start + _COUNT_CHUNK_BYTES], minlength=256)
    return _BYTE_CLASS_MATRIX @ counts


def text_statistics(text: bytes | None) -> TextStatistics:
    """Compute length features and word, line and byte ratios. All are 0 for null or empty text."""
    text = text or b""
    words = hash_words(text)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(1, len(items)) for items in (text, words, lines))
    (_, word_counts), distinct_lines = np.unique(words, return_counts=True), set(lines)
    word_lengths = np.fromiter(map(len, split_words(text)), int, len(words))
    return TextStatistics(
        math.log1p(len(words)),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        len(distinct_shingles(words, 3)) / max(1, n_words - 2),
        math.log1p(len(words) / n_lines),
        len(distinct_lines) / n_lines,
        sum(map(len, distinct_lines)) / max(1, sum(map(len, lines))),
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        *_count_byte_classes(text) / n_bytes,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 40_000,
) -> AdditiveModel:
    """Train on at most ``max_examples`` documents whose ``label_col`` is 0 or 1.

    Features are collected to the driver, but the texts are not. Null labels are ignored. If there
    are no labels, the model scores every text 0.5.
    """
    features = map_values(col("text").cast("binary"), text_statistics, "array<double>")
    examples = (
        sample_labelled_docs(docs, labels, label_col, max_examples)
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_values = pc.list_flatten(examples["features"]).to_numpy()
    return fit_additive_model(
        feature_values.reshape(-1, len(TextStatistics._fields)),
        examples["label"].to_numpy(),
    )


def quality_score(text: ColumnOrName, model: AdditiveModel) -> Column:
    """Return the probability of label 1 for every text. Null text is scored as empty."""

    def score_quality(texts: pa.Array) -> pa.Array:
        rows = (text_statistics(text.as_py()) for text in texts)
        features = np.fromiter(rows, (float, len(TextStatistics._fields)), len(texts))
        return pa.array(model.probabilities(features))

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(score_quality, "double")(as_column(text).cast("binary"))
