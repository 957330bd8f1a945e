"""Opening repertoires: similarity between players and opening recommendations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    sequence,
    size,
)

from rungwise.functions.clock import timestamp_literal
from rungwise.functions.columns import all_not_null
from rungwise.operators.series import Series
from rungwise.operators.similarity import find_similar_sets
from rungwise.operators.skew import lookup_join
from rungwise.plans.learning.outcomes import GAMES_SPLIT_TIME
from rungwise.plans.models.games import STANDARD_RULES
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table

# Smoothing term added to each opening's total weight, to shrink the affinities of rare openings.
_PRIOR_PLAYERS = 1


def build_repertoires(games: DataFrame) -> DataFrame:
    """Count standard ``games`` per lowercased ``player`` and ``opening_code``.

    Rows per player are bounded by the number of opening codes, regardless of game count.
    """
    valid_games = games.where(all_not_null("username", "opening_code"))
    standard_games = valid_games.where(col("rules") == STANDARD_RULES)
    grouped = standard_games.groupBy(lower("username").alias("player"), "opening_code")
    return grouped.agg(count("*").alias("games"))


def find_similar_repertoires(
    games: DataFrame, threshold: float = 0.5, min_codes: int = 5
) -> DataFrame:
    """Find player pairs whose opening codes have a Jaccard similarity of at least ``threshold``."""
    codes = array_sort(collect_list("opening_code")).alias("items")
    code_sets = build_repertoires(games).groupBy(col("player").alias("name")).agg(codes)
    pairs = find_similar_sets(code_sets.where(size("items") >= min_codes), threshold)
    return pairs.toDF("player_a", "player_b", "shared_codes", "similarity")


def similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with similar openings, such as training partners or alternate accounts."""
    return find_similar_repertoires(read_table(spark, data_dir, "games"))


def recommend_openings(
    games: DataFrame,
    split: datetime = GAMES_SPLIT_TIME,
    top_k: int = 5,
    min_codes: int = 3,
) -> DataFrame:
    """Recommend the unplayed openings each player is most likely to adopt after ``split``.

    Uses item-based collaborative filtering. A player's weight for an opening is its share of their
    games. The affinity from opening A to B is the fraction of A's total weight that comes from
    players who also use B. A candidate's score is its weighted mean affinity over the player's
    repertoire. Work per player is bounded by the number of opening codes. Any remaining slots fall
    back to popular openings.
    """

    def to_decimal(fraction: Column) -> Column:
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        return fraction.cast("decimal(8,7)")

    player_window = Window.partitionBy("player")
    usage_share = to_decimal(col("games") / F.sum("games").over(player_window))
    repertoires = build_repertoires(
        games.where(col("end_time") < timestamp_literal(split))
    )
    repertoires = checkpoint(
        repertoires.withColumns(
            {"use": usage_share, "codes": count("*").over(player_window)}
        )
    )
    player_openings = repertoires.select("player", "opening_code")
    weights = repertoires.withColumnRenamed("opening_code", "followed")
    total_weights = weights.groupBy("followed").agg(
        (F.sum("use") + _PRIOR_PLAYERS).alias("following")
    )
    affinities = checkpoint(
        weights.join(player_openings, "player")
        .groupBy("followed", "opening_code")
        .agg(F.sum("use").alias("shared"))
        .join(total_weights, "followed")
        .withColumn("affinity", to_decimal(col("shared") / col("following")))
        .drop("shared", "following")
    )

    eligible = weights.where(col("codes") >= min_codes)
    by_affinity = lookup_join(eligible, affinities, ["followed"], spread_by=["player"])
    by_affinity = by_affinity.withColumn(
        "score", to_decimal(col("use") * col("affinity"))
    )
    # Take enough popular openings to leave top_k after excluding those the player already uses.
    fallback_ranks = (
        eligible.select("player", "codes")
        .distinct()
        .withColumn("popularity", explode(sequence(lit(1), col("codes") + top_k)))
    )
    by_popularity = lookup_join(
        fallback_ranks,
        _rank_by_popularity(player_openings),
        ["popularity"],
        spread_by=["player"],
    )
    rank_window = player_window.orderBy(
        desc("score"), asc_nulls_last("popularity"), "opening_code"
    )
    return (
        by_affinity.unionByName(by_popularity, allowMissingColumns=True)
        .groupBy("player", "opening_code")
        .agg(F.sum("score").alias("score"), F.min("popularity").alias("popularity"))
        .join(player_openings, ["player", "opening_code"], "anti")
        .select("player", row_number().over(rank_window).alias("place"), "opening_code")
        .where(col("place") <= top_k)
    )


def _rank_by_popularity(player_openings: DataFrame) -> DataFrame:
    """Rank opening codes by descending player count, starting at 1."""
    codes = player_openings.groupBy("opening_code").agg(
        (-count("*")).alias("rarity"), lit(0).alias("list")
    )
    series = Series.of(checkpoint(codes), ["list"], ["rarity", "opening_code"])
    return checkpoint(
        series.running_sum(popularity=lit(1)).rows().drop("list", "rarity")
    )


def opening_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the openings each player is likely to adopt next."""
    return recommend_openings(read_table(spark, data_dir, "games"))
