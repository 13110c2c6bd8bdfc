"""Distinct-fan estimates against the exact count."""

import pytest
from pyspark.sql import functions as F

from terrace.operators.aliases import resolve_names
from terrace.plans import posts, reports
from terrace.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd", "sf01"])
def test_estimate_within_five_percent_of_exact(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    parsed = posts.parse_post_records(spark, tables_dir)
    resolved = resolve_names(parsed, "topic", read_table(spark, tables_dir, "team_aliases"),
                             read_table(spark, tables_dir, "teams"))
    exact = resolved.groupBy("canonical_team").agg(
        F.count_distinct(F.nullif(F.col("screenname"), F.lit(""))).alias("exact"))
    estimate = reports.approx_distinct_fans(spark, tables_dir)
    joined = exact.join(estimate, "canonical_team", "full_outer").collect()
    assert joined and all(r.exact is not None and r.fans_estimate is not None for r in joined)
    for r in joined:
        assert abs(r.fans_estimate - r.exact) <= 0.05 * r.exact, r
        if r.exact == 0:
            assert r.fans_estimate == 0
