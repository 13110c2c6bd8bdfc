"""Resampling, sharding and the manifest against plain Python over small, made-up rows, odd ones included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from terrace.llm import manifest, queries, resampling, sharding

DOCS = "doc_id long, source string, lang string, n_chars int, text string, leaf string, place long, id string, shard int, link string"


@pytest.fixture(scope="module")
def rows():
    """Invented documents: one source with most rows, copies, nulls, empty and very long texts, repeated rows."""
    rng, made = random.Random(11), []
    words = "red Green blue CAFÉ straße 12 7b x".split() + [f"w{k}" for k in range(60)]
    for k in range(400):
        text = rng.choice([" ", "\n", ", "]).join(rng.choice(words) for _ in range(rng.randint(1, 90)))
        made.append((k * 3 - 50, rng.choice(["a"] * 6 + ["b", "é", "", None]), "en", len(text), text))
    made += [(5000 + k, "a", None, None, "the same text\nagain") for k in range(150)]
    made += [(6000 + k, "b", "en", 9, made[k // 3][4]) for k in range(90)]
    made += [(7000, "c", "en", 0, None), (7001, "c", "en", 0, ""), (7002, "d", None, 1, " \n"),
             (7003, "a", "en", 1, "one long text " * 20_000), (None, "a", "en", 1, "no id"), made[0], made[0]]
    return [(*row, "x", 1, "y", 2, "z") for row in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def runs_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_importance_ranks(spark, docs, rows, nothing):
    wanted = ["Red green, BLUE blue w3", "café w5 w6 w7", None, ""]
    target = spark.createDataFrame([(k, t) for k, t in enumerate(wanted)], "item_id long, text string")
    corpus, goal = Counter(), Counter()
    for row in rows:
        corpus.update(runs_of(row[4])[1])
    for text in wanted:
        goal.update(runs_of(text)[1])
    all_corpus, all_goal = sum(corpus.values()), sum(goal.values())
    gain = [math.floor(1000 * math.log((goal[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_goal + 10_000))))
            for b in range(10_000)]
    expected, eligible = [], []
    for doc_id, _, _, _, text, *_ in rows:
        words, runs = runs_of(text)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(runs), weight, score))
        if words >= 20:
            eligible.append((-score, doc_id is None, doc_id))
    found = resampling.importance_ranks(docs, target).collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(expected)
    drawn = sorted((r["rank"], r["id"]) for r in found if r["rank"] is not None)
    assert drawn == [(k + 1, key[2]) for k, key in enumerate(sorted(eligible)[:len(eligible) // 4])]
    chosen = resampling.resampled(docs, target)
    assert chosen.columns == docs.columns and {r["doc_id"] for r in chosen.collect()} == {doc_id for _, doc_id in drawn}
    assert resampling.importance_ranks(nothing, target).count() == 0
    assert resampling.importance_ranks(docs, target.limit(0)).count() == len(rows)


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, nothing):
    texts, groups, sizes = {r[0]: r[4] or "" for r in rows}, defaultdict(Counter), Counter(r[4] or "" for r in rows)
    for shards in (16, 3):
        found = sharding.assign_shards(docs, shards).collect()
        assert Counter(r["id"] for r in found) == Counter(r[0] for r in rows)
        slots = defaultdict(list)
        groups.clear()
        for r in found:
            data = texts[r["id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
            slots[r["shard"]].append(r["slot"])
            groups[texts[r["id"]]][r["shard"]] += 1
        assert set(slots) == set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        # Only the text with more copies than a shard takes is split, over at most twice the shards it needs.
        quota = len(rows) / shards
        assert all(len(held) <= max(1, 2 * math.ceil(sizes[text] / quota) * (sizes[text] > quota)) for text, held in groups.items())
    assert sharding.assign_shards(nothing).count() == 0


def test_shards_without_spare_room(spark):
    """Every document has links, so documents can only move where others leave."""
    pairs = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).cast("string").alias("text"))
    shards = defaultdict(set)
    for r in sharding.assign_shards(pairs, 8).collect():
        shards[r["id"] % 700].add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 16


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(*map(field, row[:5]))


def tree(nodes):
    """The root of some hashes, and for each of them what stands before and after it on every level."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(where):
            run = at // 3 * 3
            paths[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 3])))
            where[k] = at // 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_manifest(docs, rows, nothing):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted((r[0] is not None, r[0], leaf(r)) for r in rows if r[1] == name)
        trees[name] = (leaves, *tree([h for *_, h in leaves]))
    root, tops = tree([trees[name][1] for name in names])
    expected = Counter()
    for name, top in zip(names, tops):
        for (_, doc_id, own), path in zip(trees[name][0], trees[name][2]):
            expected[doc_id, own, trees[name][1], root, "".join(a + b for a, b in path + top), root, True] += 1
    built = manifest.build_manifest(docs)
    assert built.root == root
    assert Counter(map(tuple, manifest.check_copies(built, docs).collect())) == expected

    changed = docs.filter("doc_id is null or doc_id != 7001").withColumn("text", F.translate("text", "\n", ""))
    wrong = {r["id"] for r in manifest.check_copies(built, changed).collect() if not r["verified"]}
    assert wrong == {r[0] for r in rows if "\n" in (r[4] or "")} | {7001}
    assert manifest.build_manifest(nothing).root is None
    assert manifest.check_copies(manifest.build_manifest(nothing), docs).count() == 0
    assert manifest.check_copies(built, nothing).filter("verified").count() == 0
    assert queries.verified_documents(docs, changed).columns == [
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
