"""Strength ratings that count who a team played against.

A team rated a is expected to score 1 / (1 + 10^((b - a) / 400)) in a match against one rated b, where a win is 1 and a
draw 0.5. The ratings of a league season are those at which every team's expected scores add up to its actual ones
(the most likely Bradley-Terry strengths). Each team also has one imagined draw against a team of the mean rating,
which keeps the ratings of teams that only won or only lost finite, and makes them unique.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEAN_RATING = 1500.0
POINTS_PER_UNIT = 400 / math.log(10)  # a rating of r natural units gives odds of e^r

RATINGS = "season string, league string, team string, matches bigint, strength double, opponent_strength double"


def solve_strengths(team: np.ndarray, opponent: np.ndarray, matches: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The strengths, in natural units around 0, of teams numbered from 0.

    Row k says that ``team[k]`` met ``opponent[k]`` ``matches[k]`` times and scored ``scores[k]`` in all. Newton steps
    are shortened so that each of them raises the likelihood, whatever the results are.
    """
    n = int(team.max()) + 1
    actual = np.bincount(team, scores, n) + 0.5
    strength = np.zeros(n)
    for _ in range(200):
        expected = 1 / (1 + np.exp(strength[opponent] - strength[team]))
        drawn = 1 / (1 + np.exp(-strength))
        missing = actual - np.bincount(team, matches * expected, n) - drawn
        weight = matches * expected * (1 - expected)
        curvature = np.diag(np.bincount(team, weight, n) + drawn * (1 - drawn))
        np.add.at(curvature, (team, opponent), -weight)
        step = np.linalg.solve(curvature, missing)
        reach = 2 * np.abs(step).max()
        if reach < 1e-12:
            break
        strength += step * (np.log1p(reach) / reach)
    return strength


def _rate_league(pairs: pd.DataFrame) -> pd.DataFrame:
    codes, teams = pd.factorize(pd.concat([pairs["team"], pairs["opponent"]]))
    team, opponent = codes[:len(pairs)], codes[len(pairs):]
    matches = pairs["matches"].to_numpy(float)
    strength = MEAN_RATING + POINTS_PER_UNIT * solve_strengths(team, opponent, matches, pairs["scores"].to_numpy(float))
    played = np.bincount(team, matches)
    return pd.DataFrame({
        "season": pairs["season"].iloc[0], "league": pairs["league"].iloc[0], "team": teams,
        "matches": played.astype("int64"), "strength": strength,
        "opponent_strength": np.bincount(team, matches * strength[opponent]) / played})


def strength_ratings(sides: DataFrame) -> DataFrame:
    """One row per season, league and team of ``sides`` (both sides of every match): its strength and that of its opponents.

    Matches without the name of either team are left out; repeated ones count. Matches are summed up per pair of teams
    first, so the task that rates a league season holds its pairs of teams, however many matches there are.
    """
    score = F.when(F.col("result") == "win", 1.0).when(F.col("result") == "draw", 0.5).otherwise(0.0)
    pairs = (sides.filter("team is not null and opponent is not null").groupBy("season", "league", "team", "opponent")
             .agg(F.count(F.lit(1)).alias("matches"), F.sum(score).alias("scores")))
    return pairs.groupBy("season", "league").applyInPandas(_rate_league, RATINGS)
