"""Corpus table readers and helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from rungwise.functions.columns import ColumnOrName, all_not_null, as_column

NULL_ID_SENTINEL = 2**63 - 1
_FOLDS, _HELD_OUT_FOLD = 3, 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``data_dir/TABLE.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, with the other columns replacing or appended to its fields.

    Operators pack their input into this struct to avoid name collisions with their own columns.
    """
    row = col("row")
    for name in packed.drop("row").columns:
        row = row.withField(name, col(name))
    return packed.select(row.alias("row")).select("row.*")


def document_sort_key(doc_id: ColumnOrName) -> Column:
    """Return the id as a non-null bigint that sorts null ids last."""
    return coalesce(as_column(doc_id).cast("long"), lit(NULL_ID_SENTINEL))


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return true for the deterministic third of ids held out for classifier evaluation."""
    fold = crc32(as_column(doc_id).cast("string")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` ids, sampled by hash.

    Null ids and labels are ignored. If an id has several labels, the highest is used.
    """
    sampled_labels = (
        labels.where(all_not_null("doc_id", label_col))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def sanitize_text(text: ColumnOrName) -> Column:
    """Make text safe to pass to Python: convert null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))
