"""The words behind sentiment spikes, against plain Python over the same posts."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from terrace.functions.text import CLEANING_STEPS
from terrace.operators.posts import envelopes
from terrace.plans import posts, reports
from terrace.streaming import counts


def words(text) -> set:
    text = (text or "").lower()
    for pattern, replacement in CLEANING_STEPS:
        text = re.sub(pattern, replacement, text, flags=re.ASCII)
    return set(text.split())


def expected(spikes, rows, team_of) -> set:
    negative = defaultdict(dict)
    for r in rows:
        message = json.loads(r.message)
        if message.get("sentiment_label") == "negative":
            day = datetime.fromtimestamp(r.timestamp // 1000, timezone.utc).date()
            negative[team_of[r.topic], day][r.original_topic, r.partition, r.offset] = words(message.get("text"))
    found = set()
    for spike in spikes:
        now = list(negative[spike.canonical_team, spike.day].values())
        base = [post for k in range(1, 8) for post in negative[spike.canonical_team, spike.day - timedelta(days=k)].values()]
        assert (len(now), len(base)) == (spike.negative, spike.base_negative)
        here, before = Counter(w for post in now for w in post), Counter(w for post in base for w in post)
        rise = {w: Fraction(n, len(now)) - (Fraction(before[w], len(base)) if base else 0) for w, n in here.items()}
        best = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], -here[w], w))[:5]
        found |= {(spike.canonical_team, spike.day, k, w, here[w], before[w], round(float(rise[w]), 12)) for k, w in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd", "sf01"])
def test_words_of_the_streams_spikes(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    team_of = {r.name: r.canonical_team for r in posts.resolve_team_aliases(spark, tables_dir).collect()}
    rows = envelopes(posts.records(spark, tables_dir)).select("topic", "original_topic", "partition", "offset", "message", "timestamp").collect()
    wanted = expected(counts.stream_sentiment_spikes(spark, tables_dir).collect(), rows, team_of)
    found = [(*r[:6], round(r.rise, 12)) for r in reports.explain_sentiment_spikes(spark, tables_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted
    assert wanted or tables != "sf01"
