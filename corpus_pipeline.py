"""Corpus pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, struct

from rungwise.llm.corpus import read_corpus_table
from rungwise.llm.jobs import TRAINING_MIX, load_multilingual_tokenizer
from rungwise.llm.mixing import mix_sources
from rungwise.llm.near_duplicates import drop_near_duplicates
from rungwise.llm.passages import remove_repeated_passages
from rungwise.llm.toxicity import drop_toxic, train_severity_model
from rungwise.sources.scratch import materialize_to_parquet


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, which operators won't overwrite."""
    return docs.select(*columns, struct("*").alias("document"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Predictions depend only on the text, so duplicate rows are
    either all kept or all dropped.
    """
    train_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_severity_model(train_docs, labels))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Null and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a smaller id.

    Recomputes ``n_chars`` if present. All rows are kept, even if the text is null or ends up empty.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("long"))
    deduplicated = remove_repeated_passages(
        _select_with_row_struct(docs, "doc_id", "text")
    )
    return deduplicated.select(document.alias("document")).select("document.*")


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampling produces duplicate rows.

    A null source is treated as its own source. Sources with no words are dropped.
    """
    df = _select_with_row_struct(docs, "doc_id", "text", "source")
    return mix_sources(df, TRAINING_MIX).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` and ``n_tokens``, and flag whether decoding restores the text.

    Null text is treated as empty and yields no tokens.
    """
    round_trip = load_multilingual_tokenizer().round_trip("text").alias("trip")
    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    return docs.select("doc_id", "source", digest, round_trip).select(
        "doc_id",
        "source",
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("long").alias("n_tokens"),
        (sha2("trip.decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", even_out_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
