"""Every job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the small table copy that holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from crease.operators import careers, catalogue, decode, innings, matches, replay, reports, season, timelines, \
    trends, validate, windows
from crease.plans import batch, streams
from crease.sources import stored
from tests.oracle import compare, data_dir

JOBS = [
    (streams.live_scorecard, season.LIVE_SCORECARD_SQL),
    (batch.decode_batting_events, decode.DECODE_BATTING_EVENTS_SQL),
    (batch.decode_bowling_events, decode.DECODE_BOWLING_EVENTS_SQL),
    (batch.decode_match_stats_job, decode.DECODE_MATCH_STATS_SQL),
    (batch.decode_match_summaries_job, decode.DECODE_MATCH_SUMMARIES_SQL),
    (batch.drop_incomplete_batting_job, validate.DROP_INCOMPLETE_BATTING_SQL),
    (batch.clamp_batting_values_job, validate.CLAMP_BATTING_VALUES_SQL),
    (batch.quarantine_bad_messages, decode.QUARANTINE_BAD_MESSAGES_SQL),
    (batch.batting_windows, windows.BATTING_WINDOWS_SQL),
    (batch.batting_windows_validated, windows.BATTING_WINDOWS_VALIDATED_SQL),
    (batch.batting_windows_per_match, windows.BATTING_WINDOWS_PER_MATCH_SQL),
    (batch.batting_sliding_windows, windows.BATTING_SLIDING_WINDOWS_SQL),
    (batch.bowling_windows, windows.BOWLING_WINDOWS_SQL),
    (batch.bowling_windows_by_balls, windows.BOWLING_WINDOWS_BY_BALLS_SQL),
    (batch.top_run_scorers, batch.TOP_RUN_SCORERS_SQL),
    (batch.career_batting, careers.CAREER_BATTING_SQL),
    (batch.career_bowling, careers.CAREER_BOWLING_SQL),
    (batch.batting_rollup, windows.BATTING_ROLLUP_SQL),
    (batch.running_strike_rate, trends.RUNNING_STRIKE_RATE_SQL),
    (batch.read_stored_table_job, stored.READ_STORED_TABLE_SQL),
    (batch.career_batch_refresh, batch.CAREER_BATCH_REFRESH_SQL),
    (batch.sink_table_overwrite, batch.SINK_TABLE_OVERWRITE_SQL),
    (batch.window_store_replay_upsert, batch.VALIDATED_STORE_MERGE_SQL),
    (batch.feed_to_careers, batch.FEED_TO_CAREERS_SQL),
    (batch.career_batting_from_cards, careers.CAREER_BATTING_FROM_CARDS_SQL),
    (batch.career_bowling_from_cards, careers.CAREER_BOWLING_FROM_CARDS_SQL),
    (batch.career_bowling_from_cards_balls, careers.CAREER_BOWLING_FROM_CARDS_BALLS_SQL),
    (batch.batting_consistency, trends.BATTING_CONSISTENCY_SQL),
    (batch.bowling_effectiveness, trends.BOWLING_EFFECTIVENESS_SQL),
    (batch.scorecard_career_import, batch.SCORECARD_CAREER_IMPORT_SQL),
    (batch.scorecard_bowling_import, batch.SCORECARD_BOWLING_IMPORT_SQL),
    (batch.import_audit, batch.IMPORT_AUDIT_SQL),
    (batch.sink_keyed_upsert, batch.SINK_KEYED_UPSERT_SQL),
    (batch.player_roles, catalogue.PLAYER_ROLES_SQL),
    (batch.role_counts, catalogue.ROLE_COUNTS_SQL),
    (batch.numbered_catalogue, catalogue.NUMBERED_CATALOGUE_SQL),
    (batch.filter_players_by_role, catalogue.FILTER_PLAYERS_BY_ROLE_SQL),
    (batch.select_players, catalogue.SELECT_PLAYERS_SQL),
    (batch.top_batters, reports.TOP_BATTERS_SQL),
    (batch.top_bowlers, reports.TOP_BOWLERS_SQL),
    (batch.strike_rate_ranking, reports.STRIKE_RATE_RANKING_SQL),
    (batch.economy_ranking, reports.ECONOMY_RANKING_SQL),
    (batch.batting_profile, reports.BATTING_PROFILE_SQL),
    (batch.wicket_efficiency, reports.WICKET_EFFICIENCY_SQL),
    (batch.wicket_efficiency_baseline, reports.WICKET_EFFICIENCY_BASELINE_SQL),
    (batch.scout_batting_report, batch.SCOUT_BATTING_REPORT_SQL),
    (batch.scout_bowling_report, batch.SCOUT_BOWLING_REPORT_SQL),
    (batch.sink_report_csv, batch.SINK_REPORT_CSV_SQL),
    (batch.match_result_lines_job, matches.MATCH_RESULT_LINES_SQL),
    (batch.match_summary_quarantine, matches.MATCH_SUMMARY_QUARANTINE_SQL),
    (batch.current_match_state_batch, matches.CURRENT_MATCH_STATE_SQL),
    (batch.player_match_trend, trends.PLAYER_MATCH_TREND_SQL),
    (batch.season_trends, season.SEASON_TRENDS_SQL),
    (batch.fielding_records, innings.FIELDING_RECORDS_SQL),
    (batch.team_selection, innings.TEAM_SELECTION_SQL),
    (batch.score_at_wicket, timelines.SCORE_AT_WICKET_SQL),
    (batch.batting_spells, timelines.BATTING_SPELLS_SQL),
    (batch.wicket_runs, timelines.WICKET_RUNS_SQL),
    (batch.stream_late_data, replay.STREAM_LATE_DATA_SQL),
    (batch.stream_bowling_late_data, replay.STREAM_BOWLING_LATE_DATA_SQL),
    (batch.stream_window_updates, replay.STREAM_WINDOW_UPDATES_SQL),
    (batch.stream_batch_agreement, replay.STREAM_BATCH_AGREEMENT_SQL),
    (batch.window_completeness, replay.WINDOW_COMPLETENESS_SQL),
]

STREAM_JOBS = [
    (streams.live_batting_stats, streams.LIVE_BATTING_STATS_SQL),
    (streams.live_batting_stats_validated, streams.LIVE_BATTING_STATS_VALIDATED_SQL),
    (streams.live_bowling_stats, streams.LIVE_BOWLING_STATS_SQL),
    (streams.tolerant_batting_stream, streams.TOLERANT_BATTING_STREAM_SQL),
    (streams.stream_batting_windows, streams.STREAM_BATTING_WINDOWS_SQL),
    (streams.stream_bowling_windows, windows.BOWLING_WINDOWS_SQL),
    (streams.sink_stream_append, streams.SINK_STREAM_APPEND_SQL),
    (streams.configured_batting_stream, streams.CONFIGURED_BATTING_STREAM_SQL),
    (streams.sink_stream_overwrite, streams.SINK_STREAM_OVERWRITE_SQL),
    (streams.match_result_feed, matches.MATCH_RESULT_FEED_SQL),
    (streams.read_feed_topic, streams.READ_FEED_TOPIC_SQL),
    (streams.current_match_state, matches.CURRENT_MATCH_STATE_SQL),
    (streams.silent_matches, timelines.SILENT_MATCHES_SQL),
    (streams.milestone_feed, timelines.MILESTONES_SQL),
    (streams.batter_bowler_duels, timelines.DUELS_SQL),
    (streams.feed_archive, streams.FEED_ARCHIVE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_batch_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert compare(job(spark, folder), sql, folder) == []


@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=[j.__name__ for j, _ in STREAM_JOBS])
def test_stream_job_matches_reference_sql(spark, job, sql):
    folder = data_dir("odd")
    assert compare(job(spark, folder), sql, folder) == []
