"""How strong teams are, from whom they met, and who will win."""

from __future__ import annotations

from math import sqrt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.season import match_outcomes
from crease.session import checkpoint_root

TOLERANCE = 1e-7
#: Matches that a team's strength must outweigh to move far from the mean.
PRIOR_MATCHES = 5.0


def _results(feed: DataFrame) -> DataFrame:
    """A row for each team and match with a result: ``team``, ``opponent`` and
    ``margin`` (1 for a win, -1 for a loss, 0 for a tie)."""
    played = match_outcomes(feed).where("decided OR tied")
    first = F.when(F.col("tied"), 0).when(F.col("match_winner") == F.col("team1"), 1).otherwise(-1)
    return played.select(F.inline(F.array(*(
        F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), margin.alias("margin"))
        for team, opponent, margin in (("team1", "team2", first), ("team2", "team1", -first))))))


def team_ratings(feed: DataFrame) -> DataFrame:
    """Each team's rating: half a point, moved by its wins over losses and by the
    ratings of its opponents.

    The ratings solve ``(2 + played) * rating = 1 + (won - lost) / 2 + the
    opponents' ratings`` for all teams at once, by conjugate gradients.  A step
    joins the teams with their pairings, which are added up beforehand, so its
    cost doesn't depend on the number of matches.  The steps end when no rating
    can be off by more than ``TOLERANCE``; as a rule they are fewer than the teams.
    """
    checkpoint_root(feed.sparkSession)
    pairs = _results(feed).groupBy("team", "opponent").agg(
        F.count("*").alias("games"), *(F.count_if(F.col("margin") == m).alias(c) for m, c in
                                       ((1, "won"), (-1, "lost"), (0, "tied")))).checkpoint()
    teams = pairs.groupBy("team").agg(F.sum("games").alias("played"), *(F.sum(c).alias(c) for c in
                                                                        ("won", "lost", "tied")))
    half = ((F.col("won") - F.col("lost")) / 2).cast("double")
    none = F.lit(0.0)
    state = teams.select("*", F.lit(0.5).alias("rating"), half.alias("left"), none.alias("step"),
                         none.alias("effect"))
    before = length = None
    while True:
        met = pairs.join(state.select(F.col("team").alias("opponent"), "left"), "opponent").groupBy("team").agg(
            F.sum(F.col("games") * F.col("left")).alias("met"))
        state = state.join(met, "team").withColumn(
            "change", (2 + F.col("played")) * F.col("left") - F.col("met")).drop("met").checkpoint()
        left, turned = state.agg(F.sum(F.col("left")**2), F.sum(F.col("left") * F.col("change"))).first()
        # The equations change by at least twice the error of the ratings.
        if sqrt(left or 0.0) <= 2 * TOLERANCE:
            break
        keep = left / before if before else 0.0
        length = left / (turned - (keep * left / length if keep else 0.0))
        before = left
        state = state.withColumns({"step": F.col("left") + keep * F.col("step"),
                                   "effect": F.col("change") + keep * F.col("effect")}).withColumns({
            "rating": F.col("rating") + length * F.col("step"),
            "left": F.col("left") - length * F.col("effect")}).drop("change")
    return state.select("team", "played", "won", "lost", "tied", "rating")


def result_forecast(feed: DataFrame) -> DataFrame:
    """The first team's chance to win each match of the latest month.

    A logistic model learns from all earlier months how much each team, the
    toss and being named first count.  Every match is learned from both sides,
    and strengths are drawn towards the mean as if by ``PRIOR_MATCHES`` matches,
    so few results don't make a favourite.  Matches without date or winner are
    left out, and without an earlier month there is no forecast.
    """
    checkpoint_root(feed.sparkSession)
    matches = match_outcomes(feed).where("decided AND date IS NOT NULL").select(
        "match_id", F.col("date").alias("match_date"), "team1", "team2", "toss_winner",
        (F.col("match_winner") == F.col("team1")).alias("team1_won")).checkpoint()
    month = F.trunc("match_date", "month")
    latest = matches.agg(F.max(month)).first()[0]

    def side(first: str, second: str, named: float) -> list:
        toss = F.when(F.col("toss_winner") == F.col(first), 1.0).when(
            F.col("toss_winner") == F.col(second), -1.0).otherwise(0.0)
        return [F.col(first).alias("first"), F.col(second).alias("second"), toss.alias("toss"),
                F.lit(named).alias("named_first")]

    earlier = matches.where(month < F.lit(latest))
    wanted = matches.where(month == F.lit(latest)).select("*", *side("team1", "team2", 1.0))
    n = earlier.count()
    if not n:
        return wanted.where("false").select("match_id", "match_date", "team1", "team2", "team1_won",
                                            F.lit(0.5).alias("team1_chance"))
    won = F.col("team1_won").cast("double")
    learned = earlier.select(*side("team1", "team2", 1.0), won.alias("won")).unionByName(
        earlier.select(*side("team2", "team1", -1.0), (1 - won).alias("won")))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["first", "second", "toss", "named_first"], outputCol="features"),
        LogisticRegression(labelCol="won", regParam=PRIOR_MATCHES / (2 * n), standardization=False,
                           fitIntercept=False)]).fit(learned)
    return model.transform(wanted).select(
        "match_id", "match_date", "team1", "team2", "team1_won",
        F.get(vector_to_array("probability"), F.lit(1)).alias("team1_chance"))
