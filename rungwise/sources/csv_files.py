"""Parse CSV lines from landing tables, and read and write ordered CSV exports."""

import re
from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    monotonically_increasing_id,
    regexp_replace,
)
from pyspark.sql.types import StructType

from rungwise.sources.manifests import Folder
from rungwise.sources.scratch import materialize_to_parquet

# Use RFC 4180 quoting and preserve whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_OPTIONS = {**_DIALECT, "header": "true", "lineSep": "\n"}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.csv")

# Names used under the export directory. Data file readers skip names starting with an underscore.
_CURRENT_DIR = "current"
_SCHEMA_FILE = "_schema.json"


def parse_csv_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse a CSV file stored as rows of ``line_no`` and ``line_text``.

    The first line is the header. Lines whose field count does not match the schema are dropped,
    and empty fields become null.
    """
    num_fields = len(StructType.fromDDL(schema))
    header_line_no = lines.agg(F.min("line_no")).scalar()
    text = regexp_replace("line_text", r"\r\z", "")
    return (
        lines.where(col("line_no") > header_line_no)
        .where(
            text.rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
            )
        )
        .select(from_csv(text, schema, _DIALECT).alias("record"))
        .select("record.*")
    )


def publish_csv(sorted_df: DataFrame, export_dir: str) -> str:
    """Export sorted rows to ``export_dir/current`` and return that path.

    The directory contains only the latest export. Part files preserve the sort order, and each has
    a header. The export is staged first and renamed into place once complete. The previous export
    is moved to a ``_retired-*`` directory, which is left for a retention policy to clean up.
    """
    folder = Folder(sorted_df.sparkSession, export_dir)
    staging_dir = f"_draft-{uuid4().hex}"
    if folder.exists(_CURRENT_DIR) and not folder.exists(
        f"{_CURRENT_DIR}/{_SCHEMA_FILE}"
    ):
        raise FileExistsError(
            f"{folder.root}/{_CURRENT_DIR} is not an export of this library"
        )
    sorted_df.write.options(**_FILE_OPTIONS).csv(f"{folder.root}/{staging_dir}")
    folder.write_json(f"{staging_dir}/{_SCHEMA_FILE}", sorted_df.schema.jsonValue())
    if folder.exists(_CURRENT_DIR):
        folder.rename(_CURRENT_DIR, f"_retired-{uuid4().hex}")
    folder.rename(staging_dir, _CURRENT_DIR)
    return f"{folder.root}/{_CURRENT_DIR}"


def read_published_csv(
    spark: SparkSession, export_dir: str, *columns: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Read the current export, optionally selecting ``columns``, and add a 1-based ``line_no``.

    If ``totals`` is given, rows are grouped by ``columns`` within each file. Each output row has
    the group's first ``line_no``, its row count as ``lines`` and the ``totals`` aggregates.
    """
    folder = Folder(spark, export_dir)
    schema = StructType.fromJson(folder.read_json(f"{_CURRENT_DIR}/{_SCHEMA_FILE}"))
    # Use a null marker that never matches, so empty fields read as null and "" as an empty string.
    reader = spark.read.options(
        **_FILE_OPTIONS, multiLine="true", nullValue=uuid4().hex
    )
    df = reader.csv(f"{folder.root}/{_CURRENT_DIR}", schema)
    columns = columns or schema.names
    df = df.select(
        "*", "_metadata.file_name", monotonically_increasing_id().alias("_row")
    )
    if totals:
        line_aggs = F.min("_row").alias("_row"), F.count("*").alias("lines")
        df = df.groupBy(*columns, "file_name").agg(*line_aggs, *totals)
        line_count = F.sum("lines")
    else:
        df = df.select(*columns, "file_name", "_row")
        line_count = F.count("*")
    df = materialize_to_parquet(df)

    # Each file is read by a single task, so its row IDs are consecutive and only need an offset.
    file_stats = df.groupBy("file_name").agg(F.min("_row"), line_count).collect()
    offsets, total_lines = {}, 0
    for file_name, first_row_id, count in sorted(
        file_stats, key=lambda row: _part_file_sort_key(row[0])
    ):
        offsets[file_name] = total_lines + 1 - first_row_id
        total_lines += count
    offset_table = pa.table(
        {
            "file_name": pa.array([*offsets], "string"),
            "_shift": pa.array(offsets.values(), "int64"),
        }
    )
    with_offsets = df.join(spark.createDataFrame(offset_table), "file_name")
    line_no = (col("_row") + col("_shift")).alias("line_no")
    return with_offsets.select(line_no, *df.drop("file_name", "_row").columns)


def _part_file_sort_key(file_name: str) -> list[int]:
    return [int(number) for number in _PART_FILE_PATTERN.fullmatch(file_name).groups()]
