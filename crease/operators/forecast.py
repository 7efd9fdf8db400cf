"""Runs to expect of each innings of a season, from the seasons before it.

The forecast is the mean innings plus what is usual for the batting position,
the player and the team.  Each of these effects is the mean of what the ones
before it leave unexplained, drawn towards zero as far as the differences
between groups could be chance; so a player with two innings counts for
little, and one never seen before for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_root

EFFECTS = ("batting_position", "name", "team")


def shrunken_means(rows: DataFrame, key: str, value: str, effect: str) -> DataFrame:
    """(key, effect): the mean of ``value``, whose overall mean is about zero,
    in each group, weighed by the share of its variance that isn't noise."""
    groups = rows.groupBy(key).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                   F.var_pop(value).alias("spread")).checkpoint()
    n, count, inside, between, squares = (x or 0.0 for x in groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("n") * F.col("spread")),
        F.sum(F.col("n") * F.col("mean")**2), F.sum(F.col("n").cast("double")**2)).first())
    noise = inside / (n - count) if n > count else 0.0
    room = n - squares / n if n else 0.0
    signal = max(0.0, (between - (count - 1) * noise) / room) if room > 0 else 0.0
    weight = F.try_divide(F.col("n") * signal, F.col("n") * signal + F.lit(noise))
    return groups.select(key, (F.col("mean") * F.coalesce(weight, F.lit(0.0))).alias(effect))


def runs_forecast(card: DataFrame) -> DataFrame:
    """A forecast for every innings with runs in the latest season of a
    batting scorecard.

    Of the innings itself only player, team and position are used.  Unknown
    and null ones have no effect, so every row gets a finite forecast.  A
    scorecard of one season gives no rows.  The group means are kept in the
    session's checkpoint folder, so each effect reads the scorecard once.
    """
    checkpoint_root(card.sparkSession)
    rows = card.where("season IS NOT NULL AND runs IS NOT NULL").select(
        "match_ref", "innings_no", "batting_position", "name", "team", "season", "runs")
    latest = rows.agg(F.max("season")).first()[0]
    earlier = rows.where(F.col("season") < F.lit(latest))
    mean = earlier.agg(F.avg("runs")).first()[0]
    wanted = rows.where(F.col("season") == F.lit(latest)).withColumn("forecast_runs", F.lit(mean))
    if mean is None:
        wanted = wanted.where("false")
    left = earlier.select(*EFFECTS, (F.col("runs") - F.lit(mean)).alias("left"))
    for key in EFFECTS:
        means = shrunken_means(left, key, "left", "effect")
        effect = F.coalesce("effect", F.lit(0.0))
        left = left.join(means, key, "left").withColumn("left", F.col("left") - effect).drop("effect")
        wanted = wanted.join(means, key, "left").withColumn(
            "forecast_runs", F.col("forecast_runs") + effect).drop("effect")
    return wanted.select("match_ref", "innings_no", "batting_position",
                         F.col("name").alias("player_name"), "runs",
                         F.col("forecast_runs").cast("double").alias("forecast_runs"))
