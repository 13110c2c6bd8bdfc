"""Finding license declarations in documents.

Every template's word runs are winnowed: of each few neighbouring runs the one with the least hash is kept
as a fingerprint. An inverted index from fingerprint to template and place picks candidates in documents,
which are winnowed alike. Passages that a template and a document share word for word are then chained along the
text, and only what lies between them is aligned. However many words were added in all, a passage is found as long as
it has more of the template than of anything else around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.license_templates import LICENSE_TEMPLATES
from terrace.llm.words import NOT_ALPHANUMERIC, hash_words, in_parts, mix

FINDINGS = "id long, license string, coverage double, matched_words int, start int, end int"


@dataclass(frozen=True)
class ScanSettings:
    """run: words per fingerprint. window: runs of which one is kept; a passage that shares
    run + window - 1 words in a row with a template is always a candidate. added: what a word counts that stands
    between two shared passages, against one for a shared word; they belong together if the shared words outweigh it.
    band: words that may in any case be added or left out before the first and after the last shared passage. coverage: least
    share of a template's words for a finding."""
    run: int = 3
    window: int = 3
    added: float = 0.2
    band: int = 8
    coverage: float = 0.8


def winnow(words: np.ndarray, settings: ScanSettings) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text and the places of their first words."""
    n = len(words) - settings.run + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = np.zeros(n, np.uint64)
    for place in range(settings.run):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[place:place + n]
    runs = mix(runs)
    if n <= settings.window:
        places = np.array([runs.argmin()])
    else:
        views = np.lib.stride_tricks.sliding_window_view(runs, settings.window)
        places = np.unique(views.argmin(1) + np.arange(len(views)))
    return runs[places], places


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order, and the first and last place they take in ``words``.

    Template word ``i`` may match places from ``i + shift - band`` to ``i + shift + band``. Of equal
    alignments the shortest passage is taken.
    """
    width = 2 * band + 1
    # For each place of the band: matched words, minus the length of the passage, its first and last place.
    none = (0, 0, -1, -1)
    row = [none] * (width + 1)
    for i, word in enumerate(template):
        before, row = row, [none] * (width + 1)
        for k in range(width):
            j = i + shift - band + k
            best = max(before[k + 1], row[k - 1] if k else none)  # leave out a template word, or pass a word
            if 0 <= j < len(words) and words[j] == word:
                matched, _, first, _ = before[k]
                first = j if first < 0 else first
                best = max(best, (matched + 1, first - j, first, j))
            row[k] = best
    matched, _, first, last = max(row)
    return matched, first, last


def common_words(first: np.ndarray, second: np.ndarray) -> int:
    """Most words that two passages share in the same order.

    The lengths for all beginnings of ``second`` are kept as bits of one number, a zero wherever they grow.
    """
    if not len(first) or not len(second):
        return 0
    places: dict[int, int] = defaultdict(int)
    for place, word in enumerate(second.tolist()):
        places[word] |= 1 << place
    ones = (1 << len(second)) - 1
    row = ones
    for word in first.tolist():
        same = row & places.get(word, 0)
        row = (row + same | row - same) & ones
    return len(second) - row.bit_count()


def shared_passages(template: np.ndarray, words: np.ndarray, shifts: list[int], least: int) -> list[tuple[int, int, int]]:
    """Passages of at least ``least`` words that stand in both, as place in ``words``, place in ``template`` and length.

    A shift is the distance between the two places.
    """
    found = []
    for shift in shifts:
        low, high = max(shift, 0), min(len(words), shift + len(template))
        equal = np.zeros(high - low + 2, bool)
        equal[1:-1] = words[low:high] == template[low - shift:high - shift]
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - first >= least:
                found.append((low + first, low + first - shift, end - first))
    return sorted(found)


def chains(passages: list[tuple[int, int, int]], size: int, added: float) -> list[list[tuple[int, int, int]]]:
    """Passages that follow each other in both texts, joined where the shared words outweigh the added ones.

    The best chain comes first; each passage is in one chain at most. No chain can gain by a gap that weighs more
    than the ``size`` words of the template, so earlier passages aren't looked at.
    """
    at, there, length = (np.array(column) for column in zip(*passages))
    ends, score, before = at + length, length.astype(float), np.full(len(at), -1)
    furthest = np.maximum.accumulate(ends)
    for k in range(1, len(at)):
        low = int(np.searchsorted(furthest[:k], at[k] - size / added))
        if low == k:
            continue
        part = slice(low, k)
        overlap = np.maximum(np.maximum(ends[part] - at[k], there[part] + length[part] - there[k]), 0)
        gain = score[part] - overlap - added * np.maximum(at[k] - ends[part], 0)
        gain[(there[part] >= there[k]) | (overlap >= length[k])] = 0
        best = int(gain.argmax())
        if gain[best] > 0:
            score[k], before[k] = length[k] + gain[best], low + best
    found, used = [], np.zeros(len(at), bool)
    for k in np.argsort(-score, kind="stable").tolist():
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(passages[k])
            k = int(before[k])
        if chain:
            found.append(chain[::-1])
    return found


def measure(template: np.ndarray, words: np.ndarray, chain: list[tuple[int, int, int]], settings: ScanSettings) -> tuple[int, int, int]:
    """How many template words the text holds along a chain, and the first and last place they take."""
    first, start, _ = chain[0]
    matched, end, done = 0, first, start
    for at, there, length in chain:
        matched += common_words(template[done:there], words[end:at])
        skipped = max(end - at, done - there, 0)
        matched, end, done = matched + length - skipped, at + length, there + length
    # Before and after the chain, too, words must outweigh what is added between them.
    reach = lambda left: max(settings.band, min(int(left / settings.added), 8 * settings.band))
    low, high = max(first - start - reach(start), 0), end + len(template) - done + reach(len(template) - done)
    before, after = words[low:first], words[end:high]
    if matched + common_words(template[:start], before) + common_words(template[done:], after) < settings.coverage * len(template):
        return 0, first, end - 1
    head, head_first, _ = align(template[:start], before, first - start - low, reach(start))
    tail, _, tail_last = align(template[done:], after, 0, reach(len(template) - done))
    return matched + head + tail, low + head_first if head else first, end + tail_last if tail else end - 1


class TemplateIndex:
    """Winnowed fingerprints of license templates, sorted for lookup."""

    def __init__(self, templates: dict[str, list[str]], settings: ScanSettings):
        self.settings, self.texts, self.places = settings, [], defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                words = hash_words(pc.utf8_lower(pa.array([text])), NOT_ALPHANUMERIC).hashes
                hashes, places = winnow(words, settings)
                # What a template repeats says little about the place; it counts only where nothing else does.
                once = np.isin(hashes, [h for h, n in zip(*np.unique(hashes, return_counts=True)) if n == 1])
                for value, place in zip(hashes[once].tolist(), places[once].tolist()) if once.any() else zip(hashes.tolist(), places.tolist()):
                    self.places[value].append((len(self.texts), place))
                self.texts.append((name, words))
        self.values = np.array(sorted(self.places), np.uint64)

    def findings(self, words: np.ndarray) -> list[tuple[str, float, int, int, int]]:
        """License, coverage, matched words and first and last word of each passage like a template.

        Where passages overlap, the one with more matched words stands, less those that the template or the
        passage has alone; then the better covered one.
        """
        settings, shifts, found = self.settings, defaultdict(set), []
        hashes, places = winnow(words, settings)
        known = np.searchsorted(self.values, hashes, "right") > np.searchsorted(self.values, hashes)
        for value, place in zip(hashes[known].tolist(), places[known].tolist()):
            for text, at in self.places[value]:
                shifts[text].add(place - at)
        for text, distances in shifts.items():
            name, template = self.texts[text]
            least = settings.coverage * len(template)
            passages = shared_passages(template, words, sorted(distances), settings.run)
            # Where fewer than half of the words needed stand in shared passages, every third word or more of the
            # rest differs, and the others can't make up for that.
            if 2 * sum(length for *_, length in passages) < least or not passages:
                continue
            for chain in chains(passages, len(template), settings.added):
                if 2 * sum(length for *_, length in chain) >= least:
                    matched, first, last = measure(template, words, chain, settings)
                    if matched >= least:
                        found.append((name, matched / len(template), matched, first, last))
        alone = lambda f: round(f[2] / f[1]) - f[2] + (f[4] - f[3] + 1) - f[2]
        found.sort(key=lambda f: (alone(f) - f[2], -f[1], f[3], f[0]))
        kept: list = []
        for f in found:
            if all(f[4] < k[3] or f[3] > k[4] for k in kept):
                kept.append(f)
        return sorted(kept, key=lambda f: f[3])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, text: str = "text",
                  doc_id: str = "doc_id", settings: ScanSettings = ScanSettings()) -> DataFrame:
    """A row for each license declaration in each document.

    Returns ``id``, ``license``, ``coverage`` (share of the template's words), ``matched_words``, and ``start``
    and ``end`` of the passage in characters of the text. Case and punctuation do not count. Documents without
    a declaration, null and empty texts give no row; repeated rows are each reported.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates or LICENSE_TEMPLATES, settings)
        for batch in in_parts(batches):
            texts, rows = batch.column(1), []
            words = hash_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
            for k, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                for name, coverage, matched, first, last in index.findings(words.hashes[low:high]):
                    data = texts[k].as_py().encode("utf-8", "surrogatepass")
                    start = len(data[:words.starts[low + first]].decode("utf-8", "replace"))
                    length = len(data[words.starts[low + first]:words.ends[low + last]].decode("utf-8", "replace"))
                    rows.append((batch.column(0)[k].as_py(), name, coverage, matched, start, start + length))
            types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in FINDINGS.split(", ")])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(scan, FINDINGS)
