"""Jobs that run the operators on a directory of corpus tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from rungwise.llm.ball_tree import exact_top_k
from rungwise.llm.corpus import is_held_out, read_corpus_table
from rungwise.llm.mixing import MixTarget, mix_sources
from rungwise.llm.near_duplicates import cluster_near_duplicates
from rungwise.llm.passages import remove_repeated_passages
from rungwise.llm.prefix_forest import approximate_top_k
from rungwise.llm.quality import quality_score, train_quality_model
from rungwise.llm.sharding import shuffle_into_shards, write_shards
from rungwise.llm.tokenizer import BytePairTokenizer
from rungwise.llm.toxicity import train_severity_model, with_severity
from rungwise.sources.scratch import new_scratch_path

# Aim for near-uniform source weights, but limit upsampling: the corpus has just been deduplicated.
TRAINING_MIX = MixTarget(entropy=0.999, max_epochs=1.25)
SHARDS = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return BytePairTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good prose. Training excludes held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return docs.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        quality_score("text", model).alias("score"),
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity. Training excludes held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_severity_model(docs, _read_training_labels(spark, data_dir))
    return with_severity(docs, model).select(
        "doc_id",
        "toxic",
        "score",
        "severity",
        "grade",
        is_held_out("doc_id").alias("held_out"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards to the shared scratch directory and return a manifest.

    Shards are balanced by ``rows``, so assignments are not stable when the shard count grows.
    Null text gets the same size and checksum as empty text.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        shuffle_into_shards(docs, SHARDS), new_scratch_path(spark)
    ).select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", load_multilingual_tokenizer().round_trip("text").alias("trip")
    ).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, words=3, threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50+ bytes of an earlier one, and hash the rest."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources at the same corpus size, returning one row per sampled document and epoch."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mixed.select(
        "doc_id", "source", "n_tokens", "epoch", "progress", "weight", "exponent"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th embedding, after flooring to 8 fractional bits."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    embeddings = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("embedding")
    )
    return exact_top_k(embeddings, embeddings.where(col("vec_id") % 50 == 0), k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_top_k(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


JOBS = [
    quality_scores,
    toxicity_grades,
    shuffled_shards,
    token_round_trip,
    near_duplicates,
    repeated_passages,
    source_mix,
    exact_neighbours,
    approximate_neighbours,
]
