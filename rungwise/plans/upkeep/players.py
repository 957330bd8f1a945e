"""Edit the manually maintained lists of tracked players. Imports never modify these lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rungwise.functions.columns import all_not_null
from rungwise.functions.text import casefold
from rungwise.operators.keyed import first_per_key
from rungwise.operators.skew import lookup_join
from rungwise.sources.scratch import checkpoint
from rungwise.sources.warehouse import Warehouse

_NAME_KEYS = ["division", "folded"]


def apply_edits(divisions: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply player edits with columns ``division``, ``name``, ``adds`` and a sortable ``order``.

    Names are compared using full case folding. An addition appends the name unless it is already
    listed, and a removal drops every match. All other entries keep their order and spelling. A null
    list stays null until a name is added, and edits for unknown divisions are ignored.

    Edits do not need to be replayed sequentially: for each name, only the last removal and the
    first addition after it affect the result.
    """
    edits = edits.where(all_not_null("name", "adds", "order"))
    existing_entries = divisions.select(
        col("id").alias("division"),
        posexplode("players").alias("place", "name"),
        lit(True).alias("adds"),
    )
    # Existing entries have a null order, so they sort before all edits.
    events = checkpoint(
        existing_entries.unionByName(
            edits.select("division", "name", "adds", "order"), True
        ).withColumns({"folded": casefold("name"), "turn": struct("order", "place")})
    )
    last_removals = (
        events.where("NOT adds")
        .groupBy(*_NAME_KEYS)
        .agg(F.max("turn").alias("removal"))
    )
    additions = lookup_join(
        events.where("adds"), checkpoint(last_removals), _NAME_KEYS, "left", ["turn"]
    )
    retained_entries = additions.where("removal IS NULL OR turn > removal")
    new_entries = first_per_key(retained_entries, _NAME_KEYS, "turn").where(
        col("place").isNull()
    )
    player_lists = (
        retained_entries.where(all_not_null("place"))
        .union(new_entries)
        .groupBy(col("division").alias("id"))
        .agg(sort_array(collect_list(struct("turn", "name")))["name"].alias("edited"))
    )
    divisions_with_additions = (
        events.where("adds").select(col("division").alias("id"), "adds").distinct()
    )
    default_players = when(all_not_null("players") | col("adds"), array())
    return (
        divisions.join(player_lists, "id", "left")
        .join(divisions_with_additions, "id", "left")
        .withColumn("players", coalesce("edited", default_players))
        .select(*divisions.columns)
    )


def edit_players(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Apply a table of edits to the warehouse's divisions.

    Returns each division's ``id``, its updated ``players`` and a ``changed`` flag.
    """
    original_divisions = warehouse.read("divisions")
    warehouse.commit(
        warehouse.replacing("divisions", apply_edits(original_divisions, edits))
    )
    original_players = original_divisions.select("id", col("players").alias("earlier"))
    has_changed = ~col("players").eqNullSafe(col("earlier"))
    updated_divisions = warehouse.read("divisions").join(original_players, "id")
    return updated_divisions.select("id", "players", has_changed.alias("changed"))


def change_players(
    warehouse: Warehouse,
    division: str,
    set_to: Sequence[str] | None = None,
    remove: Sequence[str] = (),
    add: Sequence[str] = (),
) -> DataFrame:
    """Set, remove and add one division's players, in that order, and return its updated row."""
    divisions = warehouse.read("divisions")
    is_target = col("id") == division
    if divisions.where(is_target).isEmpty():
        raise ValueError(f"{warehouse.root} has no division {division!r}")
    if set_to is not None:
        players = when(is_target, lit(list(set_to))).otherwise(col("players"))
        divisions = divisions.withColumn("players", players)
    rows = [
        (division, name, index >= len(remove), index)
        for index, name in enumerate([*remove, *add])
    ]
    edits = warehouse.spark.createDataFrame(
        rows, "division string, name string, adds boolean, order int"
    )
    warehouse.commit(warehouse.replacing("divisions", apply_edits(divisions, edits)))
    return warehouse.read("divisions").where(is_target)
