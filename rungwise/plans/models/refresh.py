"""Incrementally refresh materialized models.

Each model records the warehouse version it was last computed from. A refresh finds the keys
affected by later commits, recomputes only those keys and merges the result. All state is read from
the warehouse, so a refresh is idempotent and can follow any number of loads. Models are partitioned
by division week, so files for other weeks are not rewritten. Loads that predate the affected
divisions are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rungwise.functions.columns import all_not_null
from rungwise.operators.skew import fits_broadcast, filter_by_keys, lookup_join
from rungwise.plans.ingest.divisions import division_writes
from rungwise.plans.ingest.games import load_games
from rungwise.plans.ingest.standings import standings_writes
from rungwise.plans.models.games import PLAYER_KEYS, count_streaks
from rungwise.plans.models.standings import build_overview
from rungwise.plans.readings import Outline
from rungwise.plans.roster import DivisionPartitionMap
from rungwise.sources.scratch import checkpoint, materialize_to_parquet
from rungwise.sources.tables import read_table, create_working_copy
from rungwise.sources.warehouse import PARTITION_COLUMN, Warehouse


def refresh_overview(warehouse: Warehouse) -> DataFrame:
    """Refresh the materialized overview for the affected divisions and return the full table."""
    _refresh_model(
        warehouse,
        "standings_overview",
        "division_stats",
        ["division"],
        _compute_overview,
    )
    return warehouse.read("standings_overview")


def _compute_overview(
    stats: DataFrame, divisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    outline = Outline.of(stats)
    return build_overview(stats, divisions, outline=outline), outline.groups


def overview_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview from stored tables, then refresh it with the landed responses and pages."""
    warehouse = create_working_copy(spark, data_dir, "divisions", "division_stats")
    refresh_overview(warehouse)
    warehouse.commit(
        *division_writes(warehouse, read_table(spark, data_dir, "import_runs"))
    )
    warehouse.commit(
        *standings_writes(warehouse, read_table(spark, data_dir, "standings_pages"))
    )
    return refresh_overview(warehouse)


def refresh_streaks(warehouse: Warehouse) -> DataFrame:
    """Refresh the materialized streaks for the affected players and return the changes."""
    previous_snapshot = warehouse.as_of(warehouse.version)
    affected_keys = _refresh_model(
        warehouse, "win_streaks", "games", PLAYER_KEYS, _compute_streaks
    )
    if affected_keys is None:
        after = warehouse.read("win_streaks")
        before = (
            previous_snapshot.read("win_streaks")
            if "win_streaks" in previous_snapshot
            else after.limit(0)
        )
    else:
        before, after = (
            filter_by_keys(
                snapshot.read_near("win_streaks", affected_keys),
                affected_keys.drop(PARTITION_COLUMN),
            )
            for snapshot in (previous_snapshot, warehouse)
        )
    return diff_streaks(before, after)


def _compute_streaks(
    games: DataFrame, divisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return checkpoint(count_streaks(games, divisions)), games


def diff_streaks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' streaks, keyed by player, division and start."""
    join_keys = [*PLAYER_KEYS, "streak_start"]
    old = col("old_streak")
    new = col("new_streak")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    before = before.where(all_not_null(*join_keys)).withColumnRenamed(
        "streak", "old_streak"
    )
    after = after.where(all_not_null(*join_keys)).withColumnRenamed(
        "streak", "new_streak"
    )
    changes = before.join(after, join_keys, "full").where(~old.eqNullSafe(new))
    return changes.select(*join_keys, change_type.alias("change"), old, new)


def streaks_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed archives on top of the stored games and return the streak changes."""
    warehouse = create_working_copy(spark, data_dir, "divisions", "games")
    refresh_streaks(warehouse)
    load_games(warehouse, data_dir)
    return refresh_streaks(warehouse)


def _refresh_model(
    warehouse: Warehouse,
    model: str,
    source: str,
    key_cols: Sequence[str],
    build_model: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame | None:
    """Refresh a model derived from a source table and the divisions.

    A key is recomputed if it has new source rows or its division was activated or deactivated. A
    full refresh runs if the source was rewritten rather than appended to. Returns the recomputed
    keys with their ``PARTITION_COLUMN``, or None after a full refresh.

    ``build_model`` returns the materialized model rows and a DataFrame for the partition map:
    either its input or a summary of it that includes each division's first id.
    """
    divisions = warehouse.read("divisions")
    base_snapshot = warehouse.as_of(warehouse.notes.get(model, 0))
    is_append_only = source in base_snapshot and set(
        base_snapshot.folders(source)
    ) <= set(warehouse.folders(source))

    if is_append_only and warehouse.part_by(model) == PARTITION_COLUMN:
        new_rows = warehouse.read_new(source, base_snapshot.version)
        partition_map = DivisionPartitionMap(
            warehouse, model, divisions, new_rows, base_snapshot.version
        )
        affected_keys = partition_map.changed()
        recent_rows = warehouse.read_new(
            source, partition_map.version_before(affected_keys)
        )
        if key_cols != affected_keys.columns:
            toggled_rows = lookup_join(
                recent_rows,
                partition_map.switched().select("division"),
                ["division"],
                "semi",
            )
            affected_keys = checkpoint(
                toggled_rows.select(*key_cols)
                .union(new_rows.select(*key_cols))
                .distinct()
            )
        history = filter_by_keys(
            partition_map.since_start(recent_rows, affected_keys), affected_keys
        )
        # Filtering by broadcast keys is only a scan, which is cheaper to repeat than to materialize.
        history = (
            history
            if fits_broadcast(affected_keys)
            else materialize_to_parquet(history)
        )
        recomputed_rows, _ = build_model(history, divisions)
        stale_keys = partition_map.placed(affected_keys, spread_by=key_cols[-1])
        write = warehouse.merging(
            model,
            partition_map.placed(recomputed_rows),
            stale_keys,
            PARTITION_COLUMN,
            same_parts=True,
        )
    else:
        model_rows, partition_source = build_model(warehouse.read(source), divisions)
        partition_map = DivisionPartitionMap(
            warehouse, model, divisions, partition_source
        )
        stale_keys = None
        write = warehouse.replacing(
            model, partition_map.placed(model_rows), PARTITION_COLUMN
        )
    warehouse.commit(write, partition_map.recording(), notes={model: warehouse.version})
    return stale_keys
