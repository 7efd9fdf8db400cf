"""What a watermarked stream keeps and drops when the feed is replayed in
arrival order, computed as batch analytics.

The feed is cut into micro-batches of one UTC hour of ``received_at``.  The
watermark in force for a batch is the greatest event time of the validated
rows of all earlier batches minus the delay; a row is dropped when the end
of its window is at or before that watermark.

Spark's stateful operators (3.4 and later) test late rows against the
watermark of the previous micro-batch, so in a replay whose data batches
follow each other with no idle trigger in between, rows are dropped one
batch later than this rule says.  ``lag_batches=1`` models that case (every
micro-batch then needs a timed row); the tests check it against Structured
Streaming.  With idle triggers between data batches, Spark's drops approach
the default rule.

The per-hour table has one row per hour that holds messages, so it grows
with the time the feed spans rather than with its volume; the running
maximum over it is a single small window, and Spark picks the join that
brings the result back by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import hour_start, utc_date
from crease.operators.decode import BOWLING_ROWS_CTE, VALIDATED_ROWS_CTE
from crease.session import checkpoint_root

DELAY_SECONDS = 15 * 60
WINDOW_SECONDS = 15 * 60


def _window_start(ts, window_seconds: int = WINDOW_SECONDS):
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(F.floor(secs / window_seconds) * window_seconds)


def _watermarks(hourly: DataFrame, delay_seconds: int, lag_batches: int = 0) -> DataFrame:
    """(batch_start, watermark) from per-batch greatest event times: the
    batches before this one (and before the ``lag_batches`` just before it)."""
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding,
                                                        -1 - lag_batches)
    high = F.max("_max_event").over(earlier)
    return hourly.select("batch_start", F.timestamp_seconds(
        F.unix_seconds(high) - F.lit(delay_seconds)).alias("watermark"))


def watermark_by_batch(validated: DataFrame, delay_seconds: int = DELAY_SECONDS,
                       lag_batches: int = 0) -> DataFrame:
    """(batch_start, watermark) for every hourly batch; NULL for the first."""
    hourly = (validated.withColumn("batch_start", hour_start("received_at"))
              .groupBy("batch_start").agg(F.max("event_time").alias("_max_event")))
    return _watermarks(hourly, delay_seconds, lag_batches)


def _late(window_start: F.Column, watermark: F.Column, window_seconds: int) -> F.Column:
    window_end = F.unix_seconds(window_start) + F.lit(window_seconds)
    return F.coalesce(window_end <= F.unix_seconds(watermark), F.lit(False))


def classify_late_rows(validated: DataFrame, delay_seconds: int = DELAY_SECONDS,
                       window_seconds: int = WINDOW_SECONDS, lag_batches: int = 0) -> DataFrame:
    """Validated rows with batch_start, window_start, the watermark in force
    and ``accepted`` (false when the watermark drops the row).  Rows without
    an event time are in no window and are neither accepted nor dropped."""
    marks = watermark_by_batch(validated, delay_seconds, lag_batches)
    rows = (validated.withColumn("batch_start", hour_start("received_at"))
            .withColumn("window_start", _window_start("event_time", window_seconds)))
    rows = rows.join(marks, "batch_start", "left")
    late = _late(F.col("window_start"), F.col("watermark"), window_seconds)
    return rows.withColumn("accepted", F.col("event_time").isNotNull() & ~late)


def classify_window_cells(validated: DataFrame, delay_seconds: int = DELAY_SECONDS,
                          window_seconds: int = WINDOW_SECONDS,
                          lag_batches: int = 0) -> DataFrame:
    """The same classification on whole cells of (batch, window, player).

    All rows of a player's window that arrive in one batch share its fate,
    so the feed is parsed and aggregated once (partial aggregation before
    the shuffle) into cells with their runs, balls, row count and greatest
    event time.  The cells, far fewer and narrower than the raw messages,
    are checkpointed to the shared checkpoint folder; the watermarks and the
    classification both read them, so the feed is not parsed a second time.
    """
    timed = validated.where(F.col("event_time").isNotNull())
    cells = timed.groupBy(hour_start("received_at").alias("batch_start"),
                          _window_start("event_time", window_seconds).alias("window_start"),
                          "player_name").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
        F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("_max_event"))
    checkpoint_root(validated.sparkSession)
    cells = cells.checkpoint(eager=True)
    hourly = cells.groupBy("batch_start").agg(F.max("_max_event").alias("_max_event"))
    marks = _watermarks(hourly, delay_seconds, lag_batches)
    classified = cells.drop("_max_event").join(marks, "batch_start", "left")
    return classified.withColumn("accepted",
                             ~_late(F.col("window_start"), F.col("watermark"), window_seconds))


def dropped_late_rows(validated: DataFrame) -> DataFrame:
    """One row per message occurrence the watermark drops.  The watermarks and
    the rows both read the decoded positions and times, which are checkpointed,
    so each message is parsed once."""
    checkpoint_root(validated.sparkSession)
    times = validated.select("partition_no", "msg_offset", "received_at", "event_time").checkpoint()
    classified = classify_late_rows(times)
    return classified.where(F.col("event_time").isNotNull() & ~F.col("accepted")).select(
        "partition_no", "msg_offset", "event_time", "window_start", "watermark")


def window_updates(validated: DataFrame, lag_batches: int = 0) -> DataFrame:
    """Update-mode output per hourly batch: the cumulative totals of the
    windows that received accepted rows in that batch."""
    accepted = classify_window_cells(validated, lag_batches=lag_batches).where(F.col("accepted"))
    so_far = Window.partitionBy("window_start", "player_name").orderBy("batch_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return accepted.select("batch_start", "window_start", "player_name",
                           F.sum("runs").over(so_far).alias("total_runs"),
                           F.sum("balls").over(so_far).alias("balls_faced"))


def stream_batch_agreement(validated: DataFrame) -> DataFrame:
    """Windows where the watermarked stream's final totals differ from a batch
    run over the same rows.  Both sides come from one aggregation, so no
    join is needed; the stream side is absent when no row was accepted."""
    acc = F.col("accepted")
    agg = classify_window_cells(validated).groupBy("window_start", "player_name").agg(
        F.sum(F.when(acc, F.col("runs"))).alias("stream_runs"),
        F.sum(F.when(acc, F.col("balls"))).alias("stream_balls"),
        F.sum(F.when(acc, F.col("rows"))).alias("_accepted"),
        F.sum("runs").alias("batch_runs"), F.sum("balls").alias("batch_balls"),
        F.sum("rows").alias("_all"))
    differs = F.coalesce(F.col("_accepted"), F.lit(0)) != F.col("_all")
    return agg.where(differs).select("window_start", "player_name", "stream_runs",
                                     "stream_balls", "batch_runs", "batch_balls")


def window_completeness(validated: DataFrame) -> DataFrame:
    """Per UTC event date: validated rows, rows the stream counts, and the
    share counted.  A 15-minute window lies within one UTC day, so the date
    of its start is the date of its rows."""
    acc = F.col("accepted")
    agg = classify_window_cells(validated).groupBy(utc_date("window_start").alias("event_date")).agg(
        F.sum("rows").alias("total_rows"),
        F.coalesce(F.sum(F.when(acc, F.col("rows"))), F.lit(0)).alias("accepted_rows"))
    return agg.withColumn("completeness",
                          F.col("accepted_rows").cast("double") / F.col("total_rows").cast("double"))


# --- Result SQL (DuckDB) ----------------------------------------------------

CLASSIFIED_ROWS_CTE = (
    VALIDATED_ROWS_CTE + ",\n"
    "vb AS (SELECT *, time_bucket(INTERVAL 1 HOUR, received_at) AS batch_start FROM validated_rows),\n"
    "hourly AS (SELECT batch_start, MAX(event_time) AS max_event FROM vb GROUP BY batch_start),\n"
    "marks AS (SELECT batch_start, MAX(max_event) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS watermark FROM hourly),\n"
    "classified AS (SELECT vb.*, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, m.watermark, "
    "event_time IS NOT NULL AND NOT COALESCE(time_bucket(INTERVAL 15 MINUTE, event_time) "
    "+ INTERVAL 15 MINUTE <= m.watermark, false) AS accepted FROM vb JOIN marks m USING (batch_start))"
)

STREAM_LATE_DATA_SQL = (
    "WITH " + CLASSIFIED_ROWS_CTE + "\n"
    "SELECT partition_no, msg_offset, event_time, window_start, watermark FROM classified "
    "WHERE event_time IS NOT NULL AND NOT accepted"
)

STREAM_WINDOW_UPDATES_SQL = (
    "WITH " + CLASSIFIED_ROWS_CTE + ",\n"
    "pb AS (SELECT batch_start, window_start, player_name, SUM(runs) AS r, SUM(balls) AS b FROM classified "
    "WHERE accepted GROUP BY ALL)\n"
    "SELECT batch_start, window_start, player_name, CAST(SUM(r) OVER w AS BIGINT) AS total_runs, "
    "CAST(SUM(b) OVER w AS BIGINT) AS balls_faced FROM pb WINDOW w AS (PARTITION BY window_start, "
    "player_name ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

STREAM_BATCH_AGREEMENT_SQL = (
    "WITH " + CLASSIFIED_ROWS_CTE + ",\n"
    "a AS (SELECT window_start, player_name, CAST(SUM(runs) FILTER (WHERE accepted) AS BIGINT) AS stream_runs, "
    "CAST(SUM(balls) FILTER (WHERE accepted) AS BIGINT) AS stream_balls, "
    "COUNT(*) FILTER (WHERE accepted) AS n_acc, CAST(SUM(runs) AS BIGINT) AS batch_runs, "
    "CAST(SUM(balls) AS BIGINT) AS batch_balls, COUNT(*) AS n FROM classified WHERE event_time IS NOT NULL "
    "GROUP BY ALL)\n"
    "SELECT window_start, player_name, stream_runs, stream_balls, batch_runs, batch_balls FROM a "
    "WHERE n_acc <> n"
)

WINDOW_COMPLETENESS_SQL = (
    "WITH " + CLASSIFIED_ROWS_CTE + "\n"
    "SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS total_rows, "
    "COUNT(*) FILTER (WHERE accepted) AS accepted_rows, "
    "CAST(COUNT(*) FILTER (WHERE accepted) AS DOUBLE) / COUNT(*) AS completeness "
    "FROM classified WHERE event_time IS NOT NULL GROUP BY 1"
)

STREAM_BOWLING_LATE_DATA_SQL = (
    "WITH " + BOWLING_ROWS_CTE + ",\n"
    "vb AS (SELECT *, time_bucket(INTERVAL 1 HOUR, received_at) AS batch_start FROM bowling_rows),\n"
    "hourly AS (SELECT batch_start, MAX(event_time) AS max_event FROM vb GROUP BY batch_start),\n"
    "marks AS (SELECT batch_start, MAX(max_event) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS watermark FROM hourly)\n"
    "SELECT partition_no, msg_offset, event_time, time_bucket(INTERVAL 15 MINUTE, event_time) "
    "AS window_start, m.watermark FROM vb JOIN marks m USING (batch_start) "
    "WHERE event_time IS NOT NULL AND time_bucket(INTERVAL 15 MINUTE, event_time) "
    "+ INTERVAL 15 MINUTE <= m.watermark"
)
