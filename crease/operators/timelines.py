"""What follows from the order of events in time: scores at the fall of
wickets, spells, runs of wickets, silences, milestones and duels.

One match or player may hold a large share of all events.  So events are first
added up by second or minute, which bounds what a key has, and running totals
are taken in cells of time (:mod:`crease.functions.running`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from crease.functions.columns import epoch_seconds_to_timestamp, rate_hundredths
from crease.functions.running import so_far
from crease.operators.decode import BATTING_ROWS_CTE, BOWLING_ROWS_CTE, DECODE_MATCH_STATS_SQL, \
    VALIDATED_ROWS_CTE, decode_batting, decode_bowling, decode_match_stats, parse_payload
from crease.operators.season import MESSAGE
from crease.operators.validate import validated_batting
from crease.operators.windows import half_up_sql
from crease.schemas import BATTING_TOPIC, BOWLING_TOPIC, MATCH_STATS_TOPIC

SPELL_GAP_SECONDS = 600
SILENCE_SECONDS = 900
REACH_SECONDS = 10
MILESTONES = (50, 100, 150, 200)
SECONDS_KEY = ("match_id", "event_time", "player_name")
ACTIVITY_KEY = ("match_id", "minute")


def score_at_wicket(feed: DataFrame) -> DataFrame:
    """Every wicket message with its match's latest score at that time.

    Messages without match or event time are left out.  Of several scores of one
    time, that of more overs counts, then the higher one.  A wicket before the
    first score has none.
    """
    timed = "match_id IS NOT NULL AND event_time IS NOT NULL"
    wickets = decode_bowling(feed).where(timed).where("wickets > 0").dropDuplicates(MESSAGE).select(
        "partition_no", "msg_offset", "match_id", "bowler_name", "event_time")
    score = F.struct(F.col("event_time").alias("score_as_of"), "overs_completed", "total_score")
    scores = decode_match_stats(feed).where(timed).where("total_score IS NOT NULL").select(
        "match_id", "event_time", score.alias("score"))
    rows = so_far(wickets.unionByName(scores, allowMissingColumns=True), ["match_id"], "event_time", ["score"])
    return rows.where("msg_offset IS NOT NULL").select(
        "partition_no", "msg_offset", "match_id", "bowler_name", F.col("event_time").alias("fell_at"),
        "score.score_as_of", "score.total_score", "score.overs_completed")


def batting_spells(validated: DataFrame, gap_seconds: int = SPELL_GAP_SECONDS) -> DataFrame:
    """A player's balls of all matches, split wherever more than ``gap_seconds``
    pass without one."""
    minutes = (validated.where("event_time IS NOT NULL")
               .groupBy("player_name", F.floor(F.unix_seconds("event_time") / 60))
               .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                    F.sum("runs").alias("runs"), F.sum("balls").alias("balls")))
    length = F.unix_seconds("last") - F.unix_seconds("first") + gap_seconds
    spell = F.session_window("first", F.concat(length.cast("string"), F.lit(" seconds")))
    return (minutes.groupBy("player_name", spell)
            .agg(F.min("first").alias("spell_start"), F.max("last").alias("last_ball"),
                 F.sum("runs").alias("total_runs"), F.sum("balls").alias("balls_faced"))
            .select("player_name", "spell_start", "last_ball", "total_runs", "balls_faced",
                    rate_hundredths("total_runs", "balls_faced").alias("strike_rate")))


def wicket_runs(bowled: DataFrame) -> DataFrame:
    """Each bowler's longest run of successive balls with a wicket in one match.

    Messages that agree in bowler, match and event time are one ball.  Of runs
    of equal length the earliest counts, then the first match id.  A bowler
    without a wicket has a run of 0.
    """
    balls = (bowled.where("bowler_name IS NOT NULL AND match_id IS NOT NULL AND event_time IS NOT NULL")
             .groupBy("bowler_name", "match_id", "event_time")
             .agg(F.coalesce(F.max(F.col("wickets") > 0), F.lit(False)).alias("wicket")))
    # Wickets in a row share the last ball before them that took none.
    rows = so_far(balls.withColumn("miss", F.when(~F.col("wicket"), F.col("event_time"))),
                  ["bowler_name", "match_id"], "event_time", ["miss"])
    runs = rows.groupBy("bowler_name", "match_id", "miss").agg(
        F.count_if("wicket").alias("n"), F.min(F.when(F.col("wicket"), F.col("event_time"))).alias("started_at"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "started_at",
                          F.when(F.col("n") > 0, F.col("match_id")).alias("match_id"))).alias("best")
    return runs.groupBy("bowler_name").agg(best).select(
        "bowler_name", (-F.col("best.less")).alias("longest_run"), "best.match_id", "best.started_at")


def _watermarked(events: DataFrame, delay: str | None) -> DataFrame:
    events = events.where("match_id IS NOT NULL AND event_time IS NOT NULL")
    return events.withWatermark("event_time", delay) if delay else events


def match_activity(feed: DataFrame, watermark: str | None = None) -> DataFrame:
    """First and last message of every match in every minute, from a feed table
    or stream.  All kinds of messages but summaries count."""
    sent = parse_payload(feed.where(F.col("topic").isin(BATTING_TOPIC, BOWLING_TOPIC, MATCH_STATS_TOPIC)),
                         T.StructType([T.StructField("match_id", T.StringType()),
                                       T.StructField("timestamp", T.LongType())]), [])
    sent = sent.select("match_id", epoch_seconds_to_timestamp("timestamp").alias("event_time"))
    minutes = _watermarked(sent, watermark).groupBy("match_id", F.window("event_time", "1 minute").alias("minute"))
    return minutes.agg(F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")).select(
        "match_id", F.col("minute.start").alias("minute"), "first_at", "last_at")


def silences(activity: DataFrame, longest_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stretches of more than ``longest_seconds`` without a message of a match.

    A match that is silent now is found as soon as others have sent messages for
    that long; ``resumed_at`` is then null.
    """
    now = activity.agg(F.max("last_at")).scalar()
    following = F.lead("first_at").over(W.partitionBy("match_id").orderBy("minute"))
    rows = activity.select("match_id", F.col("last_at").alias("silent_from"), following.alias("resumed_at"),
                           now.alias("now"))
    quiet = F.unix_seconds(F.coalesce("resumed_at", "now")) - F.unix_seconds("silent_from")
    return rows.where(quiet > longest_seconds).drop("now")


def player_seconds(feed: DataFrame, watermark: str | None = None, bowling: bool = True) -> DataFrame:
    """Runs, balls faced and, with ``bowling``, balls bowled of every player in
    every second of a match, from a feed table or stream.

    Copies of a message count once.  A stream with a ``watermark`` forgets what
    is older, and ignores messages that come later still.
    """
    rows = validated_batting(decode_batting(feed)).select(
        *MESSAGE, "match_id", "player_name", "event_time", "runs", "balls")
    if bowling:
        rows = rows.unionByName(decode_bowling(feed).select(
            *MESSAGE, "match_id", F.col("bowler_name").alias("player_name"), "event_time",
            F.lit(1).alias("bowled")), allowMissingColumns=True)
    else:
        rows = rows.withColumn("bowled", F.lit(0))
    rows = _watermarked(rows.where("player_name IS NOT NULL"), watermark)
    return (rows.dropDuplicates([*MESSAGE, "event_time"]).groupBy(*SECONDS_KEY)
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("runs", "balls", "bowled"))))


def milestones(seconds: DataFrame, marks: tuple[int, ...] = MILESTONES) -> DataFrame:
    """When a batter's runs in a match reached each of ``marks``, with their runs
    and balls up to then."""
    rows = so_far(seconds.where("balls > 0").withColumn("added", F.col("runs")),
                  ["match_id", "player_name"], "event_time", ["runs", "balls"], sums=True)
    reached = F.filter(F.lit(list(marks)), lambda mark: (mark <= F.col("runs"))
                       & (mark > F.col("runs") - F.col("added")))
    return rows.select("match_id", "player_name", F.explode(reached).alias("milestone"),
                       F.col("event_time").alias("reached_at"), "runs", F.col("balls").alias("balls_faced"))


def duels(seconds: DataFrame, reach_seconds: int = REACH_SECONDS) -> DataFrame:
    """Each batter's runs and balls against each bowler.

    A batter's ball belongs to the bowler who bowled nearest in time in the same
    match, at most ``reach_seconds`` before or after; of equally near ones to the
    earlier, then to the first name.  Bowled seconds are listed once for each
    cell of time that they reach, so a ball looks for its bowler in one short
    list, and no ball is paired with more than one.
    """
    size, at = 4 * reach_seconds, F.unix_seconds("event_time")
    reached = F.array(*(F.floor((F.col("at") + off) / size) for off in (-reach_seconds, reach_seconds)))
    bowled = (seconds.where("bowled > 0").groupBy("match_id", at.alias("at"))
              .agg(F.min("player_name").alias("bowler"))
              .select("match_id", F.explode(F.array_distinct(reached)).alias("cell"), "at", "bowler")
              .groupBy("match_id", "cell").agg(F.collect_list(F.struct("at", "bowler")).alias("balls_near")))
    batted = seconds.where("balls > 0").select(
        "match_id", F.floor(at / size).alias("cell"), at.alias("second"), "player_name", "runs", "balls")
    nearest = F.array_min(F.transform("balls_near", lambda ball: F.struct(
        F.abs(ball["at"] - F.col("second")).alias("apart"), ball["at"].alias("at"), ball["bowler"].alias("bowler"))))
    return (batted.join(bowled, ["match_id", "cell"])
            .select(F.col("player_name").alias("batter"), nearest.alias("nearest"), "runs", "balls")
            .where(F.col("nearest.apart") <= reach_seconds)
            .groupBy("batter", F.col("nearest.bowler").alias("bowler"))
            .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls_faced")))


# --- Result SQL (DuckDB) ----------------------------------------------------

SCORE_AT_WICKET_SQL = (
    "WITH " + BOWLING_ROWS_CTE + ",\n"
    f"scores AS (SELECT * FROM ({DECODE_MATCH_STATS_SQL}) WHERE match_id IS NOT NULL "
    "AND event_time IS NOT NULL AND total_score IS NOT NULL),\n" """
wickets AS (SELECT DISTINCT partition_no, msg_offset, match_id, bowler_name, event_time AS fell_at
  FROM bowling_rows WHERE wickets > 0 AND match_id IS NOT NULL AND event_time IS NOT NULL)
SELECT w.*, s.event_time AS score_as_of, s.total_score, s.overs_completed
FROM wickets w LEFT JOIN scores s ON s.match_id = w.match_id AND s.event_time <= w.fell_at
QUALIFY row_number() OVER (PARTITION BY w.partition_no, w.msg_offset ORDER BY s.event_time DESC NULLS LAST,
  s.overs_completed DESC NULLS LAST, s.total_score DESC) = 1
""")

BATTING_SPELLS_SQL = "WITH " + VALIDATED_ROWS_CTE + """,
gaps AS (SELECT *, event_time - lag(event_time) OVER w > INTERVAL 10 MINUTE AS apart
  FROM validated_rows WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY player_name ORDER BY event_time)),
spells AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY player_name ORDER BY event_time) AS spell FROM gaps),
totals AS (SELECT player_name, min(event_time) AS spell_start, max(event_time) AS last_ball,
    CAST(sum(runs) AS BIGINT) AS total_runs, CAST(sum(balls) AS BIGINT) AS balls_faced
  FROM spells GROUP BY player_name, spell)
SELECT *, """ + half_up_sql("total_runs", "balls_faced") + " AS strike_rate FROM totals"

WICKET_RUNS_SQL = "WITH " + BOWLING_ROWS_CTE + """,
balls AS (SELECT bowler_name, match_id, event_time, coalesce(bool_or(wickets > 0), false) AS wicket FROM bowling_rows
  WHERE bowler_name IS NOT NULL AND match_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3),
marked AS (SELECT *, count(*) FILTER (NOT wicket) OVER (PARTITION BY bowler_name, match_id ORDER BY event_time) AS misses
  FROM balls),
runs AS (SELECT bowler_name, match_id, count(*) AS n, min(event_time) AS started_at FROM marked WHERE wicket
  GROUP BY bowler_name, match_id, misses)
SELECT b.bowler_name, coalesce(n, 0) AS longest_run, match_id, started_at
FROM (SELECT DISTINCT bowler_name FROM balls) b LEFT JOIN runs r ON r.bowler_name = b.bowler_name
QUALIFY row_number() OVER (PARTITION BY b.bowler_name ORDER BY n DESC, started_at, match_id) = 1
"""

SILENT_MATCHES_SQL = "WITH " + BATTING_ROWS_CTE + ",\n" + BOWLING_ROWS_CTE + ",\nsent AS (" + """
  SELECT match_id, event_time FROM batting_rows UNION SELECT match_id, event_time FROM bowling_rows UNION
""" + f"  SELECT match_id, event_time FROM ({DECODE_MATCH_STATS_SQL}))," + """
known AS (SELECT * FROM sent WHERE match_id IS NOT NULL AND event_time IS NOT NULL),
following AS (SELECT match_id, event_time AS silent_from, lead(event_time) OVER (PARTITION BY match_id ORDER BY event_time)
  AS resumed_at FROM known)
SELECT * FROM following
WHERE coalesce(resumed_at, (SELECT max(event_time) FROM known)) - silent_from > INTERVAL 15 MINUTE
"""

_BATTED_CTE = VALIDATED_ROWS_CTE + """,
batted AS (SELECT DISTINCT partition_no, msg_offset, match_id, player_name, event_time, runs, balls
  FROM validated_rows WHERE match_id IS NOT NULL AND event_time IS NOT NULL)"""

MILESTONES_SQL = "WITH " + _BATTED_CTE + """,
scores AS (SELECT match_id, player_name, event_time AS reached_at, CAST(sum(runs) OVER w AS BIGINT) AS runs,
    CAST(sum(balls) OVER w AS BIGINT) AS balls_faced
  FROM batted WINDOW w AS (PARTITION BY match_id, player_name ORDER BY event_time))
SELECT match_id, player_name, milestone, reached_at, runs, balls_faced
FROM scores, (VALUES (50), (100), (150), (200)) marks(milestone) WHERE runs >= milestone
QUALIFY row_number() OVER (PARTITION BY match_id, player_name, milestone ORDER BY reached_at) = 1
"""

DUELS_SQL = "WITH " + _BATTED_CTE + ",\n" + BOWLING_ROWS_CTE + """,
paired AS (SELECT b.player_name AS batter, o.bowler_name AS bowler, b.runs, b.balls
  FROM batted b JOIN bowling_rows o ON o.match_id = b.match_id AND o.bowler_name IS NOT NULL
    AND o.event_time BETWEEN b.event_time - INTERVAL 10 SECOND AND b.event_time + INTERVAL 10 SECOND
  QUALIFY row_number() OVER (PARTITION BY b.partition_no, b.msg_offset
    ORDER BY abs(epoch(o.event_time) - epoch(b.event_time)), o.event_time, o.bowler_name) = 1)
SELECT batter, bowler, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls_faced
FROM paired GROUP BY batter, bowler
"""
