"""Arithmetic shared by standings and reports.

Two rounding rules are used on purpose. Stored standings round half away from zero (``round``,
on the decimal form of the double). Report figures round half to even on the double's own value, so
81.25 shows as 81.2, but 31.650000000000002 as 31.7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """round(100 * part / whole, places), half away from zero; null when whole is 0 or null."""
    return F.round(F.try_divide(part * F.lit(100.0), whole), places)


def percentage_or_zero(part: Column, whole: Column, places: int = 2) -> Column:
    """Like :func:`percentage`, but 0 when ``whole`` is 0."""
    return F.coalesce(percentage(part, whole, places), F.lit(0.0))


def whole_share(count: Column, total: Column) -> Column:
    """floor(100 * count / total + 0.5) as an int; 0 when total is 0."""
    share = F.floor(F.try_divide(count * F.lit(100.0), total) + F.lit(0.5))
    return F.coalesce(share, F.lit(0)).cast("int")


def win_ratio(wins: Column, games: Column) -> Column:
    """wins / games, with null wins read as 0 and null or zero games read as 1."""
    return F.coalesce(wins, F.lit(0)).cast("double") / F.coalesce(F.nullif(games, F.lit(0)), F.lit(1))


def league_points(wins: Column, draws: Column, points_per_win: int) -> Column:
    """points_per_win * wins + draws, nulls as 0."""
    return (F.lit(points_per_win) * F.coalesce(wins, F.lit(0)) + F.coalesce(draws, F.lit(0))).cast("bigint")


def match_result(scored: Column, conceded: Column) -> Column:
    """'win', 'loss' or 'draw' for one side of a match."""
    return F.when(scored > conceded, "win").when(scored < conceded, "loss").otherwise("draw")


def report_round(value: Column, places: int) -> Column:
    """Round half to even on the double's own value, as report figures are shown.

    Scaling a double can turn a value just beside a half into that half. What the product lost is found
    exactly from the upper and lower half of the value's bits (Dekker) and decides such cases.
    """
    scale = F.lit(float(10 ** places))
    scaled, spread = value * scale, value * F.lit(2.0 ** 27 + 1)
    upper = spread - (spread - value)
    lost = (upper * scale - scaled) + (value - upper) * scale
    below = F.floor(scaled).cast("double")
    beside_half = (scaled - below == 0.5) & (lost != 0)
    rounded = F.when(beside_half, below + (lost > 0).cast("double")).otherwise(F.rint(scaled)) / scale
    return F.when(F.abs(scaled) < 2.0 ** 53, rounded).otherwise(value)  # larger ones have no further places


def signed_percent(change: Column) -> Column:
    """A whole-number change as a signed percentage ('+12%', '+0%', '-3%'); null stays null."""
    return F.when(change.isNotNull(), F.format_string("%+d%%", change.cast("int")))


def thousands(n: Column) -> Column:
    """A whole number with comma thousands separators ('12,345')."""
    return F.format_number(n, 0)


def first_non_empty(*columns: Column, default: Column | str | None = None) -> Column:
    """The first argument that is neither null nor empty, else ``default``."""
    parts = [F.nullif(c, F.lit("")) for c in columns]
    if default is not None:
        parts.append(default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(*parts)
