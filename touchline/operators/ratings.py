"""Team ratings that depend on each other, found by repeated joins until they settle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import trim_ws
from touchline.sinks.tables import written

FOLLOWED = 0.85
PRECISION = 1e-4


def decided_pairs(current: DataFrame) -> DataFrame:
    """Per ordered pair of teams that met: ``team``, ``opponent``, and the ``wins`` and ``losses`` of ``team``."""
    known = current.select(trim_ws("home_team").alias("h"), trim_ws("away_team").alias("a"), "home_score", "away_score"
                           ).where("home_score IS NOT NULL AND away_score IS NOT NULL AND h <> a")
    # Summed per pairing first, so that no more than a few rows per pair are shuffled.
    won = F.sign(F.col("home_score") - F.col("away_score"))
    met = known.groupBy("h", "a").agg(F.count_if(won > 0).alias("home_wins"), F.count_if(won < 0).alias("away_wins"))
    both = met.select(F.inline(F.array(
        F.struct(F.col("h").alias("team"), F.col("a").alias("opponent"), F.col("home_wins").alias("wins"),
                 F.col("away_wins").alias("losses")),
        F.struct(F.col("a").alias("team"), F.col("h").alias("opponent"), F.col("away_wins").alias("wins"),
                 F.col("home_wins").alias("losses")))))
    return both.groupBy("team", "opponent").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))


def strength_ratings(current: DataFrame) -> DataFrame:
    """``team``, ``wins``, ``losses`` and ``rating``: a team passes its rating on to the teams that beat it.

    With N teams, a rating is 0.15 / N, plus 0.85 times what the team receives:
    from each team that it beat, that team's rating times its share in that
    team's losses, and an equal part of the ratings of teams without a loss. Ratings are
    positive, add up to 1 and are exact to a relative error of ``PRECISION``.
    """
    pairs = written(decided_pairs(current), "rating-pairs")
    teams = written(pairs.groupBy("team").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses")), "rating-teams")
    count = teams.count()
    if not count:
        return teams.withColumn("rating", F.lit(None).cast("double"))
    lost = pairs.where("losses > 0").join(teams.select("team", F.col("losses").alias("all_losses")), "team")
    shares = written(lost.select("team", F.col("opponent").alias("winner"),
                                 (F.col("losses") / F.col("all_losses")).alias("share")), "rating-shares")
    received = teams.select("team", F.lit(0.0).alias("received"))
    total = 0.0

    def rating(passed_on: float) -> F.Column:
        return F.lit((1 - FOLLOWED + FOLLOWED * (1 - passed_on)) / count) + FOLLOWED * F.col("received")

    while True:
        passed = shares.join(received.select("team", rating(total).alias("rating")), "team").select(
            F.col("winner").alias("team"), (F.col("rating") * F.col("share")).alias("new"), F.lit(0.0).alias("old"))
        old = received.select("team", F.lit(0.0).alias("new"), F.col("received").alias("old"))
        summed = written(passed.unionByName(old).groupBy("team").agg(
            F.sum("new").alias("received"), F.sum("old").alias("old")), "ratings")
        total, change = summed.agg(F.sum("received"), F.sum(F.abs(F.col("received") - F.col("old")))).first()
        received = summed.select("team", "received")
        # What is still to come is at most 0.85 / 0.15 of the last change, and no rating is below 0.15 / count.
        if change * FOLLOWED / (1 - FOLLOWED) <= PRECISION * (1 - FOLLOWED) / count:
            return teams.join(received, "team").select("team", "wins", "losses", rating(total).alias("rating"))
