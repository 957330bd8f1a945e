"""Streaming monitors for the importer, needed because a missed poll cannot be backfilled."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lead, lit

from rungwise.functions.clock import whole_seconds_between
from rungwise.functions.columns import all_not_null
from rungwise.operators.keyed import filter_to_id_range
from rungwise.operators.skew import lookup_join
from rungwise.operators.spans import merge_spans
from rungwise.plans.readings import POLL_MINUTES, filter_by_active_divisions
from rungwise.plans.roster import DivisionPartitionMap
from rungwise.sources.feeds import run_fetches, parse_runs
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table, stream_table
from rungwise.sources.warehouse import (
    PARTITION_COLUMN,
    Warehouse,
    Write,
    create_scratch_warehouse,
)
from rungwise.streaming.sink import run_stream

POLL_OUTAGES = "poll_outages"
POLLED_STRETCHES = "polled_stretches"
LAST_POLLS = "last_polls"
RUN_PAGES = "run_pages"
PAGE_ARRIVALS = "page_arrivals"

OUTAGE_THRESHOLD = timedelta(minutes=15)
PAGE_DEADLINE = timedelta(minutes=POLL_MINUTES)


def follow_outages(
    warehouse: Warehouse,
    stats: DataFrame,
    divisions: DataFrame,
    every: str | None = None,
) -> None:
    """Maintain a table of resolved and ongoing polling outages for active divisions.

    The job stores only spans of continuous polling and merges each batch into them. Outages are the
    gaps between spans, and between each division's last span and the latest poll overall. A batch
    rewrites the weekly partitions of its divisions and the single partition of ongoing outages.
    """

    def detect_outages(spans: DataFrame, gap_end: Column) -> DataFrame:
        return spans.where(gap_end - col("last_poll") > OUTAGE_THRESHOLD).select(
            "division",
            "last_poll",
            "next_poll",
            whole_seconds_between("last_poll", gap_end).alias("silent_seconds"),
            PARTITION_COLUMN,
        )

    def plan_writes(batch_df: DataFrame) -> list[Write]:
        def merge_poll_spans(df: DataFrame) -> DataFrame:
            bounds = ("first_poll", "last_poll")
            return checkpoint(merge_spans(df, ["division"], *bounds, OUTAGE_THRESHOLD))

        partition_map = DivisionPartitionMap(warehouse, POLL_OUTAGES, divisions)
        polls = filter_by_active_divisions(
            batch_df.where(all_not_null("ts")), divisions
        ).select(
            "division", col("ts").alias("first_poll"), col("ts").alias("last_poll")
        )
        spans = merge_poll_spans(polls)
        affected = checkpoint(
            partition_map.placed(spans.select("division").distinct(), "division")
        )
        if POLLED_STRETCHES in warehouse:
            stored = warehouse.read_near(POLLED_STRETCHES, affected)
            spans = merge_poll_spans(
                spans.unionByName(stored.join(affected, "division", "semi"))
            )
        spans = partition_map.placed(spans, spread_by="first_poll")
        next_poll = lead("first_poll").over(
            Window.partitionBy("division").orderBy("first_poll")
        )
        gaps = checkpoint(spans.withColumn("next_poll", next_poll).drop("first_poll"))

        last_polls = gaps.where(col("next_poll").isNull()).drop(PARTITION_COLUMN)
        if LAST_POLLS in warehouse:
            unaffected = warehouse.read(LAST_POLLS).join(affected, "division", "anti")
            last_polls = checkpoint(last_polls.unionByName(unaffected))
        open_gaps = last_polls.withColumn(PARTITION_COLUMN, lit("running"))
        latest_ts = last_polls.agg(F.max("last_poll")).scalar()
        outages = detect_outages(gaps, col("next_poll")).union(
            detect_outages(open_gaps, latest_ts)
        )
        stale_keys = affected.union(open_gaps.select("division", PARTITION_COLUMN))
        return [
            warehouse.merging(POLLED_STRETCHES, spans, affected, PARTITION_COLUMN),
            warehouse.merging(POLL_OUTAGES, outages, stale_keys, PARTITION_COLUMN),
            warehouse.replacing(LAST_POLLS, last_polls),
            partition_map.recording(),
        ]

    run_stream(
        POLL_OUTAGES,
        stats.select("id", "division", "ts"),
        warehouse,
        plan_writes,
        every,
    )


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshot stream and return the polling outages of active divisions."""
    warehouse = create_scratch_warehouse(spark)
    stats = stream_table(spark, data_dir, "division_stats")
    follow_outages(warehouse, stats, read_table(spark, data_dir, "divisions"))
    return warehouse.read(POLL_OUTAGES)


def follow_run_pages(
    warehouse: Warehouse,
    import_runs: DataFrame,
    pages: DataFrame,
    every: str | None = None,
) -> None:
    """Maintain a table of runs expected to fetch standings, with their on-time page counts.

    A stream-stream outer join needs a watermark, which would drop late pages and delay the latest
    runs. Instead, the streams are unioned and a run is rematched whenever it or a page arrives.
    """

    def read_for_runs(table: str, run_ids: DataFrame, columns: list[str]) -> DataFrame:
        stored = filter_to_id_range(warehouse.read(table), run_ids, "run_id")
        return lookup_join(
            stored, run_ids, ["run_id"], "semi", spread_by=columns
        ).select(*columns)

    def plan_writes(batch_df: DataFrame) -> list[Write]:
        batch_df = checkpoint(batch_df)
        is_page = all_not_null("page_id")
        runs = parse_runs(batch_df.where(~is_page)).where(run_fetches("standings"))
        runs = runs.select("run_id", "division", col("fetched_at").alias("run_at"))
        all_pages = new_pages = (
            batch_df.where(is_page).select("page_id", "run_id", "fetched_at").distinct()
        )
        if RUN_PAGES in warehouse:
            run_ids = checkpoint(batch_df.select("run_id").distinct())
            runs = runs.union(
                read_for_runs(RUN_PAGES, run_ids, runs.columns)
            ).distinct()
            all_pages = all_pages.union(
                read_for_runs(PAGE_ARRIVALS, run_ids, all_pages.columns)
            )
        matched = match_pages(checkpoint(runs), all_pages)
        return [
            warehouse.inserting(PAGE_ARRIVALS, new_pages, ["page_id"]),
            warehouse.upserting(
                RUN_PAGES, matched, ["run_id", "run_at"], "to_date(run_at)"
            ),
        ]

    page_arrivals = pages.select("page_id", "run_id", "fetched_at")
    events = import_runs.unionByName(page_arrivals, allowMissingColumns=True)
    run_stream(RUN_PAGES, events, warehouse, plan_writes, every)


def match_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run with the number of its pages fetched before the next poll was due."""
    on_time_counts = (
        lookup_join(
            pages, runs.select("run_id", "run_at"), ["run_id"], spread_by=["page_id"]
        )
        .where(col("fetched_at").between(col("run_at"), col("run_at") + PAGE_DEADLINE))
        .groupBy("run_id")
        .agg(
            count_distinct("page_id").alias("attempts"),
            F.min("fetched_at").alias("first_page_at"),
        )
    )
    matched = runs.join(on_time_counts, "run_id", "left").fillna({"attempts": 0})
    return matched.withColumn("missed", col("attempts") == 0)


def stream_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the run and page streams and flag runs with no on-time standings page."""
    warehouse = create_scratch_warehouse(spark)
    streams = (
        stream_table(spark, data_dir, feed)
        for feed in ("import_runs", "standings_pages")
    )
    follow_run_pages(warehouse, *streams)
    return warehouse.read(RUN_PAGES).drop("run_at")
