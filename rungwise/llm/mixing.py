"""Temperature-based source mixing, using only DataFrame functions.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent
of 1 leaves the corpus unchanged. Toward 0 the weights become uniform: the entropy of the mix rises,
and small sources are upsampled more. The exponent is found by bisection.

Each source's documents are hashed into blocks. Every epoch reads the blocks in a new seeded order,
until the source's token budget is exhausted. With about as many blocks as documents per block,
no window partition holds more than the square root of a source's document count.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from rungwise.llm.corpus import unpack_rows
from rungwise.operators.skew import lookup_join
from rungwise.sources.scratch import checkpoint

# Each job evaluates all midpoints reachable in five bisection steps, so four jobs cover twenty.
_POINTS_PER_JOB, _JOBS = 2**5, 4


@dataclass(frozen=True)
class MixTarget:
    """Mixing targets. Weights are flattened until the target entropy or the epoch limit is reached.

    ``entropy``
        Target entropy as a fraction of the maximum. A corpus already above it is not reweighted.
    ``max_epochs``
        Maximum number of passes over any source.
    ``size``
        Token count of the mix, as a multiple of the corpus token count.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    size: float = 1.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.size <= self.max_epochs):
            raise ValueError("entropy lies in [0, 1], and size in (0, max_epochs]")


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text_col, lit(r"\S+"))


def _bisect_exponent(sources: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent in [0, 1] that stays within the target entropy and epoch limit."""
    raw_weight = F.pow("share", "exponent")
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = target.size * F.max(raw_weight / col("share")) / F.sum(raw_weight)
    exceeds_target = (entropy > target.entropy * log(count("*"))) | (
        epochs > target.max_epochs
    )
    low, width = 0.0, 1.0
    for _ in range(_JOBS):
        width /= _POINTS_PER_JOB
        points = lit([low + width * point for point in range(1, _POINTS_PER_JOB)])
        trials = sources.withColumn("exponent", explode(points))
        results = trials.groupBy("exponent").agg(exceeds_target).collect()
        low = max((exponent for exponent, exceeded in results if exceeded), default=low)
    return low + width


def compute_source_weights(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute ``exponent``, ``weight`` and ``budget`` per ``source`` from its ``tokens``.

    ``supply`` is the source's total token count. Sources with no tokens are excluded.
    """
    source_totals = (
        token_counts.groupBy("source")
        .agg(F.sum("tokens").alias("supply"))
        .where("supply > 0")
    )
    source_totals = checkpoint(source_totals)
    total_tokens = source_totals.agg(F.sum("supply")).first()[0] or 1
    sources = source_totals.withColumn("share", col("supply") / total_tokens)
    exponent = _bisect_exponent(sources, target)
    raw_weight = F.pow("share", exponent)
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1)
    return sources.select(
        "source",
        "supply",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        F.round(weight * total_tokens * target.size).cast("long").alias("budget"),
    )


def _sum_preceding_tokens(*keys: str, order: list) -> Column:
    """Return the running total of ``tokens`` partitioned by ``keys``, excluding the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("tokens").over(window))


def _plan_reads(doc_tokens: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Build a read plan with one row per ``source``, ``block`` and ``epoch``.

    The block that exhausts a budget gets a ``last_draw`` cutoff; documents after it are skipped.
    """
    blocks = checkpoint(
        doc_tokens.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    )
    sources = checkpoint(compute_source_weights(blocks, target).where("budget > 0"))
    epochs = sequence(lit(0), ceil(col("budget") / col("supply")).cast("int") - 1)
    order = [xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    tokens_used = col("epoch") * col("supply") + _sum_preceding_tokens(
        "source", "epoch", order=order
    )
    reads = checkpoint(
        lookup_join(blocks, sources, ["source"], spread_by=["block"])
        .withColumn("epoch", explode(epochs))
        .withColumn("left", col("budget") - tokens_used)
        .where("left >= 0")
        .withColumn("progress", 1 - col("left") / col("budget"))
    )
    plan_columns = ["source", "block", "epoch", "progress", "weight", "exponent"]
    fits_budget = col("tokens") <= col("left")
    midpoint = _sum_preceding_tokens("source", order=["draw"]) + col("tokens") / 2
    last_reads = reads.where(~fits_budget).drop("tokens")
    partial_reads = (
        lookup_join(doc_tokens, last_reads, ["source", "block"], spread_by=["draw"])
        .withColumn("fits", midpoint <= col("left"))
        .where("fits")
        .groupBy(*plan_columns)
        .agg(F.max("draw").alias("last_draw"))
    )
    full_reads = reads.where(fits_budget).select(*plan_columns)
    return checkpoint(full_reads.unionByName(partial_reads, allowMissingColumns=True))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents by ``source``, returning one row per sampled document and epoch.

    Adds ``n_tokens`` (word count by default), a zero-based ``epoch``, the source's ``weight``, the
    ``exponent``, and ``progress``: the fraction of the source's budget used before this block.
    Sorting by ``progress`` interleaves the sources according to their weights throughout the mix.

    Documents are never truncated, so each budget is met to within half a document. Null is treated
    as its own source. Null and empty texts have no tokens and are sampled with their blocks, but a
    source with no tokens at all gets no weight and no rows. Rows with the same id and text are
    included or excluded together.
    """
    tokens = greatest((word_count() if tokens is None else tokens).cast("long"), lit(0))
    packed = docs.select(
        struct("source").alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        tokens.alias("n_tokens"),
        struct("*").alias("row"),
    )
    doc_tokens = checkpoint(
        packed.groupBy("source", "draw").agg(F.sum("n_tokens").alias("tokens"))
    )
    max_source_docs = (
        doc_tokens.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    )
    block = pmod("draw", lit(math.isqrt(max_source_docs)))
    read_plan = _plan_reads(doc_tokens.withColumn("block", block), target, seed)
    mixed = lookup_join(
        packed.withColumn("block", block),
        read_plan,
        ["source", "block"],
        spread_by=["draw"],
    )
    mixed = mixed.where(col("last_draw").isNull() | (col("draw") <= col("last_draw")))
    return unpack_rows(
        mixed.select("row", "n_tokens", "epoch", "progress", "weight", "exponent")
    )
