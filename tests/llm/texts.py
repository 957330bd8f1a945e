"""Factories for test documents. All words and texts are synthetic."""

from random import Random

from pyspark.sql.functions import create_map, current_timestamp, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = ["ka", "mi", "ro", "té", "su", "ne", "lo", "ßa", "vi", "du", "水", "po"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    "row",
    "doc",
    "block",
    "bucket",
    "draw",
    "digest",
    "node",
    "label",
    "count",
    "a.b",
]


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[index] = word
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding colliding columns."""
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    return docs_df.withColumns(
        extra_columns | {"tags": create_map(lit("seen"), current_timestamp())}
    )


def assert_extra_columns_unchanged(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)
    assert all(list(row["tags"]) == ["seen"] for row in rows)
