"""Corpus operators against plain Python over small, made-up rows, odd ones included."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrace.llm import (exact_dedup, language, license_templates, licenses, mixing, near_dedup, packing, quality, url_filter,
                         vector_search, warc)
from terrace.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, digest string, id string, score double"
WORDS = {"en": "the of and with that house green water stone from there which people light under",
         "de": "der und nicht wasser stein grün straße über zwischen leute licht unter haus schön",
         "fr": "le la les et maison verte eau pierre où être gens lumière sous avec dans été"}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: three languages, copies, near copies, nulls, empty and very long texts."""
    rng, made = random.Random(7), []
    for k in range(150):
        lang = rng.choice(list(WORDS))
        made.append((k, prose(rng, lang, rng.randint(1, 300)), lang, rng.choice(["a", "a", "a", "b", "c", None])))
    made += [(k + 1000, " " + made[k][1].replace(" ", "\n"), "en", "a") for k in range(0, 60, 3)]
    made += [(k + 2000, made[5][1], None, "b") for k in range(40)]
    long = prose(rng, "en", 30_000)
    made += [(3000, long, "en", "c"), (3001, long + " end", "en", "c"), (3002, None, "en", "a"), (3003, "", None, None),
             (3004, " \t\n", "de", "b"), (3005, "12 <|endoftext|>  34", "fr", "b"), (None, "no id here", None, "a"), made[0], made[0]]
    return [(*row, "x", "y", 0.5) for row in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def stripped(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[stripped(text)].append((-len(text or ""), doc_id is None, doc_id))
    expected = sorted((str(m[2]), str(min(g)[2]), len(g)) for g in groups.values() for m in g)
    for counters in (1000, 20):
        found = exact_dedup.duplicate_report(docs, counters=counters).collect()
        assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"]) for r in found) == expected
        assert sum(r["kept"] for r in found) == len(groups)
        kept = exact_dedup.drop_duplicates(docs, counters=counters)
        assert kept.columns == docs.columns
        assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(min(g)[2]) for g in groups.values())
    assert exact_dedup.duplicate_report(nothing).count() == exact_dedup.drop_duplicates(nothing).count() == 0


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, nothing):
    rng = random.Random(3)
    base = [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 99)) for _ in range(200)]
    made = []
    for k in range(120):  # a large group of copies with a few words changed, around the limit of similarity
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(200)] = f"new{rng.random()}"
        made.append((k, " ".join(words)))
    made += [(500 + k, " ".join(f"w{rng.random()}" for _ in range(rng.randint(1, 80)))) for k in range(40)]
    made += [(900, None), (901, ""), (902, made[0][1]), (903, made[125][1])]
    sets, leader = {k: shingles(t) for k, t in made}, {k: k for k, _ in made}

    def top(k):
        while leader[k] != k:
            k = leader[k]
        return k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                leader[high] = low
    frame = spark.createDataFrame(made, "doc_id long, text string")
    found = near_dedup.near_duplicate_classes(frame).collect()
    assert {r["id"]: r["class_id"] for r in found} == {k: top(k) for k in sets}
    assert sorted(r["id"] for r in found if r["kept"]) == sorted({top(k) for k in sets})
    assert near_dedup.drop_near_duplicates(frame).count() == len({top(k) for k in sets})
    assert near_dedup.drop_near_duplicates(nothing).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    first, second = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    same = near_dedup.dart_signature(elements, first, 4096) == near_dedup.dart_signature(elements, second, 4096)
    assert abs(same.mean() - np.minimum(first, second).sum() / np.maximum(first, second).sum()) < 0.04


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "high long, low long")).collect()
    assert {r["node"]: r["component"] for r in found} == {k: 1 if k < 100 else 100 for e in edges for k in e}


def test_mixing(docs, rows, nothing):
    found = mixing.mixture_report(docs, [5, 2, 1]).collect()
    sizes = sorted((str(r[0]), len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows)
    assert sorted((str(r["id"]), r["size"]) for r in found) == sizes
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in found:
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert 0 <= r["times"] <= 2 and r["target"] <= 2 * r["source_size"]
    assert math.isclose(sum(target.values()), 1.5 * sum(n for _, n in sizes))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixture_report(docs, [5, 2, 1]).collect()))
    mixed = mixing.mixed(docs, [5, 2, 1])
    assert mixed.columns == docs.columns and mixed.count() == sum(r["times"] for r in found)
    assert mixing.mixed(nothing, [5, 2, 1]).count() == 0


def test_packing(docs, rows, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = defaultdict(list)
    for row in rows:
        texts[row[0]].append(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0])
    for doc_id, encoded in texts.items():
        if len(encoded) == 1:
            assert [t for _, part in sorted(pieces[doc_id]) for t in part] == encoded[0]
        assert sum(len(part) for _, part in pieces[doc_id]) == sum(map(len, encoded))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack(nothing).count() == 0


def test_differencing_balances_and_raises_the_window_count():
    windows = packing.balanced_windows([8, 7, 6, 5, 4], 16)
    assert sorted(i for w in windows for i in w) == [0, 1, 2, 3, 4] and len(windows) == 2
    assert len(packing.balanced_windows([6, 6, 6], 10)) == 3
    assert packing.balanced_windows([], 10) == []


def test_languages(docs, nothing):
    model = language.fit_languages(docs.filter("doc_id % 2 = 0"))
    found = language.add_language(docs, model, keep=[F.col("doc_id"), F.col("lang"), F.length("text").alias("n")]).collect()
    long = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 1000 and r["doc_id"] % 2 and r["n"] > 60]
    assert long and all(r["lang_pred"] == r["lang"] for r in long)
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {3002, 3003, 3004}
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = language.keep_languages(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    unlearned = language.fit_languages(nothing)
    assert language.add_language(docs, unlearned, keep=[]).filter("lang_pred != 'und'").count() == 0
    assert language.keep_languages(docs, unlearned).count() == docs.count() - 3


def test_short_texts_are_kept_however_many_languages_are_learned(spark):
    """Each made-up language has words of its own, from the same letters."""
    rng = random.Random(3)
    words = {f"l{k}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(40)] for k in range(48)}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    settings = language.KernelSettings(landmarks=8)
    labels = [lang for lang in words for _ in range(20)]
    model = language.LanguageModel.fit(language.presence([text(lang, 30) for lang in labels], settings), labels, settings)
    made = [(lang, text(lang, 2)) for lang in words for _ in range(10)]
    right = [row for row, found in zip(made, model.predict([t for _, t in made])[0]) if row[0] == found]
    kept = language.keep_languages(spark.createDataFrame(right, "lang string, text string"), model)
    assert len(right) > 240 and kept.count() == len(right)


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = {"http://A.Example.NET/en/1?q": "allow", "https://x.net/": "block", "https://x.net": None, None: None,
            "no scheme": None, "http://notexample.org/net/": None, "http://b.net#/en/": None, "ftp://b.net/a\nb": "block"}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls) and found[0]["host"] == "a.example.net" and found[0]["path"] == "/en/1"
    for k, verdict in enumerate(urls.values()):
        assert (found[k]["verdict"] == verdict) if verdict else found[k]["rule"] is None
    # Most pages below /spam are known to be bad, so the others there are rejected; /news stays.
    known = [("h", f"/{part}/*", bad) for part, bad, n in (("spam", True, 30), ("spam", None, 5), ("news", False, 30)) for _ in range(n)]
    judged = url_filter.judged_templates(spark.createDataFrame(known, "host string, shape string, bad boolean")).collect()
    assert {r["shape"]: r["rejected"] for r in judged} == {"/spam/*": True, "/news/*": False}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_urls_without_labels_are_allowed_when_most_labels_are_bad(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "org", "/fr/")]
    urls = [f"http://h{k % 9}.net/a/{k}" for k in range(95)] + [f"http://a.org/fr/{k}" for k in range(5)]
    clean = ["http://b.com/news/1", "http://c.com/", "http://a.org/en/1", None]
    pages = spark.createDataFrame(list(enumerate(urls + clean)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(len(found))] == ["block"] * 95 + ["allow"] * 9


def test_bad_sections_stay_apart_however_many_others_there_are(spark):
    rules = [url_filter.Rule("block", "a.com", "/de/"), url_filter.Rule("block", "a.com", "/1/"),
             url_filter.Rule("allow", "org", "/")]
    urls = [f"http://a.com/{part}/{k}" for part in ("de", "1") for k in range(30)]
    clean = [f"http://a.com/section-{'x' * k}/{k}" for k in range(60)] + ["http://b.org/"] * 60
    pages = spark.createDataFrame(list(enumerate(urls + clean)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(len(found))] == ["block"] * 60 + ["allow"] * 120


def test_urls_are_judged_by_labels_of_their_own_kind(spark):
    """Made-up labels: everything below /free is bad but for one section, and /blog is mixed."""
    made = [(f"http://a.com/free/{'s' * k}/{n}", True) for k in range(1, 12) for n in range(8)]
    made += [(f"http://a.com/free/good/{n}", False) for n in range(30)]
    made += [(f"http://a.com/blog/{'b' * k}/{n}", k % 2 == 0) for k in range(1, 12) for n in range(8)]
    unknown = {"http://a.com/free/new/1": "block", "http://a.com/free/good/new": "allow", "http://a.com/blog/new/1": "allow",
               "http://a.com/blog/bb/new1": "block", "http://b.com/free/s/1": "allow"}
    pages = spark.createDataFrame([(k, u, b) for k, (u, b) in enumerate(made + [(u, None) for u in unknown])],
                                  "page_id long, url string, known boolean")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, [], bad=F.col("known")).collect()}
    assert [found[len(made) + k] for k in range(len(unknown))] == list(unknown.values())


def test_urls_are_told_apart_by_every_segment(spark):
    rules = [url_filter.Rule("block", "a.com", "/a/b/c/d/bad/")]
    urls = [f"http://a.com/a/b/c/d/bad/x/{k}" for k in range(30)]
    clean = [f"http://a.com/a/b/c/d/{part}" for part in ("good/x/1", "good/", "", "bad")] + ["http://a.com/a"]
    pages = spark.createDataFrame(list(enumerate(urls + clean)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(len(found))] == ["block"] * 30 + ["allow"] * 5


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>ä\r\n\r\nWARC/1.1</p>", "", None, "<p>same</p>", "<p>same</p>", "<p>same</p>", "x" * 3_000_000]
    pages = spark.createDataFrame([(k, f"http://h/{k}\nX: y", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/one-stream")
    warc.normalise_archives(spark, f"{tmp_path}/one-stream", f"{tmp_path}/indexed")
    found = {int(re.search(r"\d+", r["record_id"])[0]): r for r in warc.read_records(spark, f"{tmp_path}/indexed").collect()}
    assert sorted(found) == list(range(len(html)))
    for k, text in enumerate(html):
        data = (text or "").encode()
        assert found[k]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[k]["payload_length"] == len(data)
        assert found[k]["payload"] == (None if k in (1, 3, 4) else data)
    assert found[3]["refers_to"] == "<urn:page:5>" and found[5]["record_type"] == "response"
    entry = warc.read_index(spark, f"{tmp_path}/indexed").orderBy(F.desc("length")).first()
    with open(entry["archive"].removeprefix("file:"), "rb") as archive:
        archive.seek(entry["offset"])
        assert zlib.decompress(archive.read(entry["length"]), 31).startswith(b"WARC/1.1\r\n")


def test_archives_that_are_cut_off_or_padded(tmp_path):
    record = lambda k: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n".encode()
    stream = zlib.compressobj(wbits=31)
    half = stream.compress(record(1)) + stream.flush(zlib.Z_FULL_FLUSH)
    whole = half + stream.compress(record(2)) + stream.flush()
    source, target = tmp_path / "in.gz", f"{tmp_path}/out.warc.gz"
    for data in (half, whole[:-3]):
        source.write_bytes(data)
        with pytest.raises(ValueError, match="cut off"):
            warc.normalise_archive(str(source), target)
    source.write_bytes(whole + b"\0" * 700_000 + whole + b"\0" * 10)
    warc.normalise_archive(str(source), target)
    with open(target + ".index.json") as index:
        assert len(index.readlines()) == 4


def test_archive_folders_by_scheme():
    assert warc.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b" and warc.arrow_uri("/tmp/a:b") == "/tmp/a:b"
    assert warc.arrow_uri("file:/tmp/x") == "file:///tmp/x" and warc.arrow_uri("hdfs://host/x") == "hdfs://host/x"
    for path in ("dbfs:/x", "wasb://c@a/x"):
        with pytest.raises(ValueError):
            warc.arrow_uri(path)


def test_archives_of_an_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string, digest string"), f"{tmp_path}/a")
    warc.normalise_archives(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert warc.read_records(spark, f"{tmp_path}/b").count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, rng.choice([0.0, 0.5, -0.25, 1.0], 6).tolist()) for k in range(300)]
    odd = [(600, None), (601, [1.0, None]), (602, [float("nan")] * 6), (603, [float("inf")] * 6), (None, [1.0] * 6), vectors[7]]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest(frame, F.col("vec_id") % 20 == 0, candidate_block=64, query_block=4).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    valid = vectors + [odd[4], odd[5]]
    for query, x in vectors[::20]:
        scores = [(-int(np.dot(np.floor(256 * np.array(x)), np.floor(256 * np.array(y)))), k is None, k or 0, k) for k, y in valid if k != query]
        assert found[query] == [(s[3], -s[0]) for s in sorted(scores, key=lambda s: s[:3])[:5]]
    assert len(found) == 15 and vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_licenses(spark, nothing):
    grant = licenses.LICENSE_TEMPLATES["MIT"][1]
    changed = grant.replace("free of charge", "free of any charge").replace("obtaining", "getting")
    texts = ["été " * 50 + "Released under the MIT license!", f"intro {changed} outro", "nothing of the kind", None, "",
             "Licensed under the Apache License, Version 2.0. More text. Released under the MIT License."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["id"], r["start"], r["license"], texts[r["id"]][r["start"]:r["end"]]) for r in licenses.find_licenses(frame).collect())
    assert [(i, name) for i, _, name, _ in found] == [(0, "MIT"), (1, "MIT"), (5, "Apache-2.0"), (5, "MIT")]
    assert found[0][3] == "Released under the MIT license" and found[1][3] == changed
    assert licenses.find_licenses(nothing).count() == 0


def test_quality(spark, nothing):
    rng = random.Random(1)
    junk = lambda: " ".join(f"{w}$$%" for w in prose(rng, "en", 40).split())
    made = [(k, junk() if k % 4 == 0 else prose(rng, "en", 40), "bad" if k % 4 == 0 else "good") for k in range(400)]
    frame = spark.createDataFrame(made + [(900, None, None), (901, "", "good"), (None, "green water stone", "good")],
                                  "doc_id long, text string, source string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 200)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(frame.select("doc_id", "text"), labels)
    found = {r["id"]: r for r in quality.judge_quality(frame, model, F.col("source"), F.lit(None)).collect()}
    assert len(found) == 403 and all(found[k]["kept"] == (k % 4 > 0) for k in range(200, 400))
    assert found[201]["site_share"] > 0.9 and found[200]["site_share"] < 0.1
    assert not found[900]["kept"] and not found[901]["kept"]
    assert quality.judge_quality(nothing, model, F.col("source"), F.col("lang")).count() == 0


def test_text_hashes_do_not_depend_on_the_batch():
    texts = ["ab cd  ab", "cd", None, "", " x\tab"]
    whole = near_dedup.hash_words(pa.array(texts))
    for k, text in enumerate(texts):
        alone = near_dedup.hash_words(pa.array([text], pa.string()))
        assert whole.hashes[whole.bounds[k]:whole.bounds[k + 1]].tolist() == alone.hashes.tolist()
    assert whole.hashes[0] == whole.hashes[2] and len(set(whole.hashes.tolist())) == 3


def test_licenses_that_differ_in_a_word_are_told_apart(spark):
    lines = [(texts[0], name) for name, texts in licenses.LICENSE_TEMPLATES.items()]
    docs = spark.createDataFrame([(k, f"Made-up words before. {line} And after.") for k, (line, _) in enumerate(lines)],
                                 "doc_id long, text string")
    found = {(r["id"], r["license"]) for r in licenses.find_licenses(docs).collect()}
    assert found == {(k, name) for k, (_, name) in enumerate(lines)}


def test_whole_licenses_and_notices_are_reported_as_themselves(spark):
    whole = [(name, text.strip()) for name, texts in licenses.LICENSE_TEMPLATES.items() for text in texts]
    docs = spark.createDataFrame([(k, f"Made-up words before. {text} And after.") for k, (_, text) in enumerate(whole)],
                                 "doc_id long, text string")
    found = [(r["id"], r["license"], r["coverage"], r["start"], r["end"]) for r in licenses.find_licenses(docs).collect()]
    words = lambda text: [m for m in re.finditer("[A-Za-z0-9]+", text)]
    assert sorted(found) == [(k, name, 1.0, 22 + words(text)[0].start(), 22 + words(text)[-1].end())
                             for k, (name, text) in enumerate(whole)]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT"} <= {name for name, text in whole if len(text) > 1000}


def altered_licenses():
    """Whole licenses with a word before each line, and with eight made-up phrases, none beside the first or last word."""
    rng = random.Random(9)
    for name, text in license_templates.LICENSE_TEXTS.items():
        yield name, "\n".join("dnl " + line for line in text.splitlines())
        words = text.split(" ")
        for _ in range(8):
            words.insert(rng.randrange(2, len(words) - 1), "as the makers of this work have agreed among themselves")
        yield name, " ".join(words)


def test_licenses_with_many_added_words_are_reported_whole(spark):
    made = list(altered_licenses())
    docs = spark.createDataFrame([(k, f"Invented words. {text} Further words.") for k, (_, text) in enumerate(made)], "doc_id long, text string")
    found = {r["id"]: r for r in licenses.find_licenses(docs).collect()}
    assert len(found) == len(made)
    for k, (name, text) in enumerate(made):
        assert found[k]["license"] == name and found[k]["coverage"] > 0.98
        assert found[k]["end"] - found[k]["start"] >= 0.97 * len(text.strip())


def test_license_alignment_equals_brute_force():
    """Invented templates with words changed, added and left out, in text that shares no word with them."""
    rng = np.random.default_rng(8)

    def most_common(first, second):
        row = [0] * (len(second) + 1)
        for a in first:
            before, row = row, [0]
            for k, b in enumerate(second):
                row.append(max(row[-1], before[k + 1], before[k] + (a == b)))
        return row[-1]

    for size in (12, 40, 150):
        index = licenses.TemplateIndex({}, licenses.ScanSettings())
        template = rng.integers(1, 60, size).astype(np.uint64)
        index = licenses.TemplateIndex({"made-up": [" ".join(f"w{t}" for t in template)]}, licenses.ScanSettings())
        template = index.texts[0][1]
        for _ in range(40):
            words = template.tolist()
            for _ in range(rng.integers(0, size // 10 + 1)):
                place, kind = int(rng.integers(len(words))), rng.integers(3)
                words[place:place + (kind != 1)] = [int(rng.integers(1 << 40))] * int(kind != 0)
            text = np.array([*range(50), *words, *range(90, 140)], np.uint64)
            matched = most_common(template.tolist(), words)
            assert licenses.common_words(template, text) == matched
            found = index.findings(text)
            assert [f[2] for f in found] == [matched]


def test_words_and_weight_of_a_text_equal_plain_python(spark):
    """Made-up texts. They are searched for runs of characters: no text is taken apart into its characters or words."""
    def expected(text):
        text = text or ""
        size = max(len(text), 1)
        share = lambda characters: 1 - sum(c not in characters for c in text) / size
        words = share(" \n\t\r") * size + 1
        odd_words = max(3 - size / words, (size / words - 12) / 12, 0.0)
        weight = 1 - 5 * share("#$%&*|<>{}[]\\^~_=+@!") - max(share("0123456789") - 0.1, 0.0) - odd_words - max(1 - words / 20, 0.0) / 2
        return len(re.findall(r"[^ \t-\r]+", text)), max(0.25, weight)

    texts = [None, "", " ", "\n\t", "word", " two words\n", "a\x0bb\x0cc\r\nd", "no\u00a0break \U0001f600 \u0967\u0968 \x00", "#$%&*|<>{}[]\\^~_=+@! x",
             "1234567890 " * 9, "The mean word of this text is as long as in prose. " * 3, "[draft] the price was 12 dollars, or 10% less than in 1999 ^_^ " * 4]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    counted = frame.select("id", mixing.word_count(F.col("text")), mixing.quality_weight(F.col("text")))
    assert {row[0]: tuple(row)[1:] for row in counted.collect()} == dict(enumerate(map(expected, texts)))
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan and "regexp_extract_all(" not in plan


def test_mixing_takes_the_callers_quality(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    good = F.col("doc_id") % 2 == 0
    taken = mixing.mixture_report(docs, [1], total_share=0.5, quality=F.when(good, 1.0)).groupBy(F.col("id") % 2 == 0).agg(F.sum("times")).collect()
    shares = dict(map(tuple, taken))
    assert abs(shares[True] + shares[False] - 2000) <= 1 and shares[True] > 2 * shares[False]
