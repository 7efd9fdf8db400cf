"""Declared schemas of the feed payloads and the stored tables.

Nothing is inferred: JSON payloads are parsed against these structs, and
stored tables are written with exactly these columns.
"""

from pyspark.sql import types as T

# Topics of the message feed.
BATTING_TOPIC = "batting-balls"
BOWLING_TOPIC = "bowling-balls"
MATCH_STATS_TOPIC = "match-stats"
SUMMARY_TOPIC = "match-summaries"

# Raw feed messages as read from the broker (or its archive).
FEED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Batting payload in both layouts: ``balls`` (current) or ``balls_faced``
# (older).  ``timestamp`` is integer epoch seconds of the event.
BATTING_PAYLOAD = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("balls", T.IntegerType()),
    T.StructField("balls_faced", T.IntegerType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event_type", T.StringType()),
])

BOWLING_PAYLOAD = T.StructType([
    T.StructField("bowler_name", T.StringType()),
    T.StructField("wickets", T.IntegerType()),
    T.StructField("runs_conceded", T.IntegerType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event_type", T.StringType()),
])

MATCH_STATS_PAYLOAD = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("total_score", T.IntegerType()),
    T.StructField("run_rate", T.DoubleType()),
    T.StructField("overs_completed", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event_type", T.StringType()),
])

# ``date`` is parsed from text separately so that only YYYY-MM-DD is accepted.
SUMMARY_PAYLOAD = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2", T.StringType()),
    T.StructField("toss_winner", T.StringType()),
    T.StructField("match_winner", T.StringType()),
    T.StructField("result_type", T.StringType()),
    T.StructField("umpires", T.ArrayType(T.StringType())),
])

RATE = T.DecimalType(10, 2)

# Stored 15-minute statistics, keyed by (window_start, window_end, name).
BATTING_STATS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("total_runs", T.LongType()),
    T.StructField("balls_faced", T.LongType()),
    T.StructField("strike_rate", RATE),
])
BATTING_STATS_KEY = ("window_start", "window_end", "player_name")

BOWLING_STATS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("bowler_name", T.StringType()),
    T.StructField("total_wickets", T.LongType()),
    T.StructField("total_runs_conceded", T.LongType()),
    T.StructField("economy_rate", RATE),
])
BOWLING_STATS_KEY = ("window_start", "window_end", "bowler_name")

# Career tables, keyed by name.
CAREER_BATTING = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("career_runs", T.LongType()),
    T.StructField("avg_strike_rate", T.DoubleType()),
    T.StructField("total_balls_faced", T.LongType()),
    T.StructField("highest_score", T.LongType()),
    T.StructField("lowest_strike_rate", T.DoubleType()),
    T.StructField("innings_count", T.LongType()),
])

CAREER_BOWLING = T.StructType([
    T.StructField("bowler_name", T.StringType()),
    T.StructField("career_wickets", T.LongType()),
    T.StructField("avg_economy", T.DoubleType()),
    T.StructField("total_runs_conceded", T.LongType()),
    T.StructField("best_bowling_figures", T.LongType()),
    T.StructField("best_economy", T.DoubleType()),
    T.StructField("spells_bowled", T.LongType()),
])

# Display headers of the two scouting reports, in column order.
BATTING_REPORT_HEADERS = ["Player", "Career Runs", "Avg Strike Rate", "Highest Score", "Innings"]
BOWLING_REPORT_HEADERS = ["Bowler", "Wickets", "Economy Rate", "Best Figures", "Spells",
                          "Runs Conceded", "Wicket Efficiency"]
