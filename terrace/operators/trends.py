"""Whether teams became better or worse over many years.

The slope is the median of the changes between all pairs of a team's years (Theil and Sen), which single odd years
hardly move, and the Mann-Kendall test tells whether the rises outnumber the falls by more than chance. A team has one
number per year, so its years fit into one short array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def two_sided(z: Column) -> Column:
    """The chance that a standard normal value lies at least as far from 0 as ``z``.

    The area between is the density at ``z`` times the sum of z, z^3 / 3, z^5 / (3 * 5) and so on. Beyond 8 nothing
    is left that a double could show.
    """
    z = F.least(F.abs(z), F.lit(8.0))
    start = F.struct(z.alias("term"), z.alias("total"))

    def add(sum_so_far: Column, n: Column) -> Column:
        term = sum_so_far["term"] * z * z / (2 * n + 1)
        return F.struct(term.alias("term"), (sum_so_far["total"] + term).alias("total"))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(150)), start, add)["total"]
    return F.greatest(1 - 2 * F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * total, F.lit(0.0))


def yearly_trends(yearly: DataFrame, key: list[str], level: float = 0.05) -> DataFrame:
    """The trend of each team's win rate; ``yearly`` has ``key``, ``year``, ``wins`` and ``games_played``.

    Rows of the same year are summed. Teams with fewer than two years are left out, and so are years without games.
    ``s`` is the number of pairs of years in which the rate rose, less those in which it fell. The p-value is
    corrected for equal rates and continuity.
    """
    rates = (yearly.groupBy(*key, "year").agg(F.sum("wins").alias("wins"), F.sum("games_played").alias("games"))
             .filter("games > 0").select(*key, "year", (100.0 * F.col("wins") / F.col("games")).alias("rate")))
    teams = rates.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("year", "rate"))).alias("rates")).filter("size(rates) > 1")
    later = lambda a: F.filter("rates", lambda b: b["year"] > a["year"])
    pairs = F.flatten(F.transform("rates", lambda a: F.transform(later(a), lambda b: F.struct(
        ((b["rate"] - a["rate"]) / (b["year"] - a["year"])).alias("slope"), F.signum(b["rate"] - a["rate"]).alias("sign")))))
    # Each year adds its share of the correction for the group of equal rates it belongs to.
    equal = F.transform("rates", lambda a: F.size(F.filter("rates", lambda b: b["rate"] == a["rate"])))
    n, middle = F.size("rates"), F.floor(F.size("slopes") / 2).cast("int")
    tied = F.aggregate(equal, F.lit(0).cast("long"), lambda total, t: total + (t - 1) * (2 * t + 5))
    measured = (teams.withColumn("pairs", pairs)
                .withColumn("slopes", F.array_sort("pairs.slope"))
                .withColumn("s", F.aggregate("pairs.sign", F.lit(0.0), lambda total, sign: total + sign).cast("long"))
                .withColumn("slope", (F.get("slopes", middle) + F.get("slopes", F.size("slopes") - 1 - middle)) / 2)
                .withColumn("spread", F.sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18.0)))
    z = F.coalesce(F.try_divide(F.abs("s") - 1, F.col("spread")), F.lit(0.0))
    tested = measured.withColumn("z", z).withColumn("chance", F.when(F.col("s") == 0, 1.0).otherwise(two_sided(F.col("z"))))
    direction = F.when(F.col("chance") >= level, "stable").when(F.col("s") > 0, "up").otherwise("down")
    return tested.select(
        *key, n.cast("long").alias("years"), F.col("rates")[0]["year"].alias("first_year"), F.element_at("rates", -1)["year"].alias("last_year"),
        F.round("slope", 6).alias("slope"), "s", F.round("chance", 4).alias("p_value"), direction.alias("trend"))
