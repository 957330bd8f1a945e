"""Job registry. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from rungwise.plans.games.openings import (
    opening_move_tree,
    opening_performance,
    top_player_openings,
)
from rungwise.plans.games.polls import games_with_standing, trophy_game_reconciliation
from rungwise.plans.games.results import (
    daily_ratings,
    frequent_opponents,
    head_to_head,
    player_result_totals,
    results_by_rating_gap,
)
from rungwise.plans.games.sequences import (
    duration_percentiles,
    longest_win_streaks,
    play_sessions,
    session_fatigue,
)
from rungwise.plans.games.tracked import tracked_player_games
from rungwise.plans.ingest.archives import (
    archive_fetch_plan,
    archive_reconciliation,
    latest_archive_games,
    pgn_tags,
)
from rungwise.plans.ingest.divisions import division_upsert
from rungwise.plans.ingest.games import games_insert_if_absent
from rungwise.plans.ingest.importer import import_run_replay
from rungwise.plans.ingest.openings import opening_list_refresh
from rungwise.plans.ingest.quarantine import payload_quarantine
from rungwise.plans.ingest.standings import standings_append
from rungwise.plans.learning.anomalies import suspicious_scoring
from rungwise.plans.learning.forecasts import rest_prediction, trophy_gain_forecast
from rungwise.plans.learning.outcomes import trophy_value_fit, win_probability_model
from rungwise.plans.learning.repertoires import (
    opening_recommendations,
    similar_repertoires,
)
from rungwise.plans.learning.schedules import play_schedule_clusters
from rungwise.plans.models.build import warehouse_build
from rungwise.plans.models.dashboard import dashboard_scorecard
from rungwise.plans.models.export import standings_export
from rungwise.plans.models.games import division_games, games_with_duration, win_streaks
from rungwise.plans.models.refresh import (
    overview_incremental_refresh,
    streaks_incremental_refresh,
)
from rungwise.plans.models.standings import active_standings, standings_overview
from rungwise.plans.network.pools import (
    opponent_communities,
    opponent_components,
    win_chain_distance,
)
from rungwise.plans.network.ratings import (
    daily_elo_replay,
    player_strengths,
    win_graph_rank,
)
from rungwise.plans.quality.audits import (
    duplicate_standings,
    late_standings,
    orphan_references,
    ranking_audit,
)
from rungwise.plans.quality.declared import (
    failing_source_rows,
    model_tests,
    source_tests,
)
from rungwise.plans.standings.leaders import (
    latest_leaderboard,
    lead_spells,
    rival_overtakes,
)
from rungwise.plans.standings.levels import (
    activity_heatmap,
    approx_distinct_players,
    approx_trophy_quantiles,
    level_transitions,
    place_thresholds,
)
from rungwise.plans.standings.progress import (
    daily_trophy_gain,
    nearest_trophy_deltas,
    pace_projection,
)
from rungwise.plans.standings.rest import downtime_by_clock, rest_periods
from rungwise.plans.upkeep.backfill import games_division_backfill
from rungwise.plans.upkeep.close_out import division_close_out
from rungwise.plans.upkeep.condense import (
    standings_change_history,
    standings_compaction,
)
from rungwise.plans.upkeep.gaps import (
    active_division_coverage,
    poll_slots,
    standings_gaps,
)
from rungwise.plans.upkeep.repair import (
    gap_fill_accuracy,
    overview_after_repair,
    standings_gap_fill,
)
from rungwise.streaming.games import (
    stream_current_streaks,
    stream_play_sessions,
    stream_sliding_form,
)
from rungwise.streaming.loads import (
    stream_division_upsert,
    stream_games_insert,
    stream_standings_append,
)
from rungwise.streaming.monitors import stream_missing_pages, stream_poll_outages
from rungwise.streaming.standings import stream_live_standings, stream_trophy_deltas

__all__ = sorted(name for name, value in globals().items() if callable(value))
