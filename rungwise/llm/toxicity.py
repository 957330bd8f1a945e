"""Toxicity severity scoring using ordinal regression on words and word stems.

Each word in a text adds ``1 + ln(count)`` to its own term and to its prefix terms, which generalize
to word forms not seen in training. Each term has two features: term frequency, for words that are
abusive in any text, and density, for words that may appear harmlessly in a long text. Weights are
non-negative, so benign words cannot offset abusive ones.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_if, exp, explode, log, split, sqrt, struct

from rungwise.llm.arrays import map_values
from rungwise.llm.corpus import sample_labelled_docs, sanitize_text
from rungwise.llm.ordinal import SparseRows, fit_ordinal
from rungwise.llm.shingles import shingle_set
from rungwise.llm.words import split_chunks
from rungwise.operators.keyed import first_per_key
from rungwise.sources.scratch import checkpoint

_WORD = re.compile(r"\w+")
_BETWEEN_WORDS = re.compile(r"\W")
_STEM_LENGTHS = range(3, 11)
# Density is term frequency per page of this many words. A quarter page is added for smoothing.
_PAGE_WORDS = 400
_WORD_CACHE_SIZE = 200_000
_SHINGLE_WORDS = 5


def _count_words(text: str) -> Counter:
    return Counter(
        chain.from_iterable(
            map(_WORD.findall, split_chunks(text.lower(), _BETWEEN_WORDS))
        )
    )


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "-" for length in _STEM_LENGTHS if len(word) > length),
    ]


def _distinct_terms(text: str) -> str:
    return " ".join(
        {term for word in _count_words(text) for term in _extract_terms(word)}
    )


class _Lexicon(dict):
    """Matches vocabulary terms in text, caching the term ids of recently seen words."""

    def __init__(self, vocabulary: list[str]):
        self._numbers = {term: term_id for term_id, term in enumerate(vocabulary)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        term_ids = self[word] = tuple(
            self._numbers[t] for t in _extract_terms(word) if t in self._numbers
        )
        return term_ids

    def features(self, text: str) -> list[tuple[int, float]]:
        """Return (index, value) pairs: ``2 n`` is term n's frequency, ``2 n + 1`` its density."""
        counts = _count_words(text)
        term_freqs = defaultdict(float)
        for word in compress(counts, map(self.__getitem__, counts)):
            for term_id in self[word]:
                term_freqs[2 * term_id] += 1 + math.log(counts[word])
        pages = counts.total() / _PAGE_WORDS + 0.25
        return [
            *term_freqs.items(),
            *((i + 1, freq / pages) for i, freq in term_freqs.items()),
        ]


@dataclass(frozen=True)
class SeverityModel:
    """Frequency and density weights per term, and the thresholds between adjacent grades."""

    weights: dict[str, list[float]]
    thresholds: list[float]


def _least_shingle(text: bytes | None) -> bytes:
    return shingle_set(text or b"", _SHINGLE_WORDS)[:1].tobytes()


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by id, then drop most near-duplicates using their minimum shingle hash.

    Otherwise every rare word in a heavily duplicated abusive text would be learned as abusive.
    """
    min_hash = map_values(col("text").cast("binary"), _least_shingle, "binary")
    unique_docs = first_per_key(sample, ["doc_id"], "text").withColumn(
        "family", min_hash
    )
    return checkpoint(first_per_key(unique_docs, ["label", "family"], "doc_id"))


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> list[Row]:
    """Select the terms most significantly associated with grades above 0.

    Each row has the ``term``, the ``log_ratio`` of its rates in toxic and non-toxic texts, and the
    number of non-toxic texts that contain it (``harmless``).
    """
    is_toxic = col("label") > 0
    counts = count_if(is_toxic).alias("graded"), count_if(~is_toxic).alias("harmless")
    total_toxic, total_harmless = examples.agg(*counts).first()
    base_rate = (total_toxic + 1) / (total_toxic + total_harmless + 2)
    n_toxic = col("graded")
    n_harmless = col("harmless")
    association = (n_toxic - base_rate * (n_toxic + n_harmless)) / sqrt(
        n_toxic + n_harmless
    )
    log_ratio = log((n_toxic / base_rate + 1) / (n_harmless / (1 - base_rate) + 1))
    terms = map_values(sanitize_text("text"), _distinct_terms, "string")
    return (
        examples.select("label", explode(split(terms, " ")).alias("term"))
        .groupBy("term")
        .agg(*counts)
        .where((n_toxic > 1) & (association > 0))
        .orderBy(association.desc(), "term")
        .limit(max_terms)
        .select("term", log_ratio.alias("log_ratio"), "harmless")
        .collect()
    )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    num_toxic_grades: int = 3,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 8.0,
) -> SeverityModel:
    """Train on up to ``max_examples`` documents, graded from 0 (non-toxic) up in ``label_col``.

    Only features of the ``max_terms`` most predictive terms are collected to the driver. Terms that
    are rarer in non-toxic texts get a smaller L1 ``penalty``.

    Binary labels carry no severity information, so their positive examples are bucketed into
    ``num_toxic_grades`` quantiles by their scores from an initial fit; pass 1 to keep them binary.
    Null and negative labels are ignored. With no valid labels, no text is classified as toxic.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_examples).where(
        "label >= 0"
    )
    examples = _deduplicate_examples(sample)
    terms = _select_predictive_terms(examples, max_terms)
    vocabulary = [row.term for row in terms]
    entries = map_values(
        sanitize_text("text"),
        _Lexicon(vocabulary).features,
        "array<struct<feature int, value double>>",
    )
    table = (
        examples.select("doc_id", "label", entries.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    col_indices, values = (
        part.to_numpy() for part in pc.list_flatten(table["entries"]).flatten()
    )
    row_indices = pc.list_parent_indices(table["entries"]).to_numpy()
    # Terms absent from non-toxic texts need no density feature, which a long text could dilute.
    feature_mask = np.array([(True, row.harmless > 0) for row in terms]).ravel()
    features = SparseRows(
        row_indices, col_indices, values * feature_mask[col_indices], len(table)
    )
    penalties = np.repeat([penalty / row.log_ratio**2 for row in terms], 2)

    grades = table["label"].to_numpy()
    num_grades = grades.max(initial=1) + 1
    weights, thresholds = fit_ordinal(features, grades, num_grades, penalties)
    if num_grades == 2 and num_toxic_grades > 1 and weights.any():
        scores = features.times(weights)
        cutoffs = np.quantile(
            scores[grades > 0], np.arange(1, num_toxic_grades) / num_toxic_grades
        )
        grades = grades * (1 + np.searchsorted(cutoffs, scores))
        weights, thresholds = fit_ordinal(
            features, grades, num_toxic_grades + 1, penalties
        )
    by_term = zip(vocabulary, weights.reshape(-1, 2).tolist())
    return SeverityModel(
        {term: pair for term, pair in by_term if any(pair)}, thresholds.tolist()
    )


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add prediction columns based on each document's full text. Null text is treated as empty.

    ``severity`` is the expected grade and ``grade`` is the median. ``score`` is the probability of
    a grade above 0, and ``toxic`` is true when it is at least 0.5.
    """
    lexicon = _Lexicon(list(model.weights))
    weights = list(chain(*model.weights.values()))

    def score_text(text: str) -> float:
        return math.fsum(
            weights[index] * value for index, value in lexicon.features(text)
        )

    def probability_above(threshold: float) -> Column:
        return 1 / (1 + exp(threshold - col("severity")))

    probabilities = [probability_above(threshold) for threshold in model.thresholds]
    scored = docs.withColumn(
        "severity", map_values(sanitize_text("text"), score_text, "double")
    )
    return scored.withColumns(
        {
            "severity": sum(probabilities),
            "grade": sum(
                (probability >= 0.5).cast("int") for probability in probabilities
            ),
            "score": probabilities[0],
            "toxic": probabilities[0] >= 0.5,
        }
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Drop rows that :func:`with_severity` classifies as toxic, leaving the rest unchanged."""
    scored = with_severity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(~col("toxic")).select("row.*")
