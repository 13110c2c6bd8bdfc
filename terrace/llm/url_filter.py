"""Judging urls by host rules and by a tree of path templates for each host.

Rules name a host and the start of a path. Urls that no rule fits are judged by their template: the url's
path with its variable segments replaced by a wildcard. Branches below the same parent whose labelled
urls are bad equally often are merged, and a template is rejected if enough of its own labelled urls are bad; one without labels is
allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import lookup, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WILDCARD = "*"
# Stands for all branches that labels don't set apart. No path holds it, so it is never a branch's own name.
OTHERS = "?"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""
    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """How templates are built and judged.

    similar: branches whose shares of bad urls differ by fewer standard errors are merged.
    prior_count: labelled urls, half of them bad, that are added to those of each template, so that a few
    labels don't reject it. As many labelled branches are added below one parent when it is judged whether these
    speak for the branches without labels.
    reject_from: share of bad urls, with the added ones, from which a template is rejected.
    """
    similar: float = 2.0
    prior_count: float = 4.0
    reject_from: float = 0.8


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; both null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def path_shape(path: Column) -> Column:
    """The path with every segment that holds a digit replaced by the wildcard."""
    return F.regexp_replace(path, r"[^/]*[0-9][^/]*", WILDCARD)


def _branch(shapes: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Extend each shape's ``template`` by its segment at ``level`` if the branch's labels set it apart from
    those beside it, else by the name that all other branches share.

    Where a further segment can't change a verdict, the template stays: without bad urls, with bad ones only,
    and for a single shape. ``growing`` tells which shapes go on to the next level.
    """
    segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
    rows = shapes.drop("growing").withColumn("segment", segment)
    branches = rows.groupBy("host", "template", "segment").agg(
        F.sum("labelled").alias("n"), F.sum("bad").alias("k"), F.sum("urls").alias("urls"),
        F.count(F.lit(1)).alias("shapes"))
    parents = branches.groupBy("host", "template").agg(
        F.count_if(F.col("n") > 0).alias("known"), F.count_if(2 * F.col("k") > F.col("n")).alias("bad_ones"), F.sum("n").alias("all_n"), F.sum("k").alias("all_k"),
        ((F.sum("k") > 0) & (F.sum("k") < F.sum("urls")) & (F.sum("shapes") > 1)).alias("divided"))
    other_n, other_k = F.col("all_n") - F.col("n"), F.col("all_k") - F.col("k")
    share = F.col("all_k") / F.greatest("all_n", F.lit(1))
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01))
                   * (1 / F.greatest("n", F.lit(1)) + 1 / F.greatest(other_n, F.lit(1))))
    differs = F.abs(F.col("k") / F.greatest("n", F.lit(1)) - other_k / F.greatest(other_n, F.lit(1))) / error
    # Branches without labels are judged by the others only if nearly all of these are bad, or nearly all good, each
    # counting once however many labels it has. Otherwise labelled branches keep to themselves.
    bad_ones = (F.col("bad_ones") + settings.prior_count / 2) / (F.col("known") + settings.prior_count)
    alike = F.greatest(bad_ones, 1 - bad_ones) >= settings.reject_from
    apart = (F.col("n") > 0) & (~alike | (differs >= settings.similar))
    named = apart | (F.col("segment") == "")
    names = (branches.join(parents, ["host", "template"])
             .select("host", "template", "segment", "divided",
                     F.when(named, F.col("segment")).otherwise(OTHERS).alias("name")))
    longer = F.when(F.col("divided"), F.concat("template", F.lit("/"), "name")).otherwise(F.col("template"))
    # A path that ends here takes part once more, as the branch without a name.
    growing = F.col("divided") & (F.size("segments") > level)
    return (rows.join(names, ["host", "template", "segment"])
            .withColumns({"template": longer, "growing": growing}).drop("segment", "name", "divided"))


def judged_templates(urls: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The template of every (``host``, ``shape``) and whether it is rejected. A template spells out as much of
    a path as it takes to tell urls apart by their labels.

    ``urls`` has ``host``, ``shape`` and ``bad`` (true, false or null for urls without a label).
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("urls"), F.count("bad").alias("labelled"),
        F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
    segments = F.filter(F.split("shape", "/"), lambda segment: segment != "")
    growing = saved(shapes.withColumns({"template": F.lit(""), "segments": segments}))
    grown, level = [], 0
    while not grown or not growing.isEmpty():
        longer = saved(_branch(growing, level, settings))
        grown.append(longer.filter("not growing"))
        growing, level = longer.filter("growing"), level + 1
    shapes = reduce(DataFrame.union, grown)
    # Not smoothed towards the share among all labels: that tells how many of the rules block, not what
    # is known of a template.
    share = (F.sum("bad") + settings.prior_count / 2) / (F.sum("labelled") + settings.prior_count)
    templates = shapes.groupBy("host", "template").agg(F.when(F.sum("labelled") > 0, share).alias("bad_share"))
    rejected = F.coalesce(F.col("bad_share") >= settings.reject_from, F.lit(False))
    return shapes.join(templates, ["host", "template"]).select(
        "host", "shape", "template", "bad_share", rejected.alias("rejected"))


def judge_urls(pages: DataFrame, rules: list[Rule], settings: TreeSettings = TreeSettings(),
               url: str = "url", page_id: str = "page_id", bad: Column | None = None) -> DataFrame:
    """A verdict for every row: ``page_id``, ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and
    ``verdict`` (``allow`` or ``block``).

    Templates are judged by the labels ``bad`` (true, false or null for unknown), and where a page has none by the
    verdict of its rule; ``bad_share`` is null for a template without labels. A label decides about its page only
    through the template. A null url, or one without ``://``, has an empty host and path and is judged
    like any other.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"),
                        (F.lit(None) if bad is None else bad).cast("boolean").alias("label"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": name, "ruled": verdict, "shape": path_shape(F.col("path"))})
    templates = saved(judged_templates(
        rows.select("host", "shape", F.coalesce("label", F.col("ruled") == "block").alias("bad")), settings))
    judged = F.when(F.col("rejected"), "block").otherwise("allow")
    return rows.join(lookup(templates), ["host", "shape"]).select(
        "page_id", "host", "path", "rule", "template", "bad_share", F.coalesce("ruled", judged).alias("verdict"))
