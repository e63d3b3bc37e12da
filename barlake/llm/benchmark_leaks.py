"""Benchmark items that occur in documents, also with other numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders,
case and punctuation go. Runs of ``WINDOW`` template words are hashed, and each
document's runs are looked up among those of the benchmark. A document leaks an
item if a copy in it holds at least ``least_cover`` of the item's runs and the
placeholders are filled consistently: one value of the item always became the
same value of the copy. That tells a question with new numbers from chance
likeness. Each copy is judged by itself, so a document may hold several versions.
Of a long item, ``least_run`` successive template words are enough.

Windows that many items share, such as a common opening, are not looked up in the
first place where an item can do without: a copy must then have enough of the other
windows, and only for such copies are the shared ones counted too.

The look-up table travels to the tasks. It is sent in parts of at most
``part_items`` items, with one pass over the documents for each part, so its size
is bounded for any benchmark.

Defined results: a NULL or empty text matches nothing, on either side. An item
shorter than a window is one run of its own length. Items with equal templates
are all reported. A document that repeats an item is reported once for it, and
rows that repeat a document id once each. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import NO_TERM, hash_words, text_slices, windows

WINDOW = 8
# Words that count as units after a number.
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs oz pound pounds ton tons ml l "
         "liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
         "weeks month months year years dollar dollars cent cents euro euros usd eur gbp percent degree degrees mph kmh")

SHARED = 50  # runs that more items have than this are looked up last
NUMBER, NAME, UNIT = 1, 2, 3
_PLACEHOLDER = np.array([0, 0x6E756D, 0x6E616D65, 0x756E6974], dtype=np.uint64)
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_STOP = np.isin(_BYTES, list(b".!?:\n\r"))
_UNIT_WORDS = np.sort(hash_words(np.frombuffer(UNITS.encode(), dtype=np.uint8), np.array([0, len(UNITS)]))[0])


@dataclass
class Templates:
    """Template words of several texts: their hashes, kinds (0: a plain word),
    the hashes of the words they stand for, and the bounds of each text."""

    words: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def templates(data: np.ndarray, bounds: np.ndarray) -> list[Templates]:
    """Replace numbers, names and units; successive numbers or names count as one.

    Whether a capital that begins a sentence belongs to a name cannot be seen, so
    there are three readings: no names, as in texts written in capitals; names
    inside sentences only; and every capitalised word as a name."""
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    if len(capital):  # accented capitals in UTF-8
        data = data.copy()
        data[capital] += 0x20
    values, begin, end, first = hash_words(data, bounds, NO_TERM)
    kinds = np.zeros(len(values), dtype=np.int8)
    capitals = opens = np.zeros(len(values), dtype=bool)
    if len(values):
        kinds[_DIGIT[data[begin]]] = NUMBER
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        opens = np.ones(len(values), dtype=bool)
        opens[1:] = stops[begin[1:]] > stops[end[:-1]]
        opens[first[:-1][first[:-1] < len(values)]] = True
        second = data[np.minimum(begin + 1, len(data) - 1)]
        capitals = _UPPER[data[begin]] & (end - begin > 1) & _LOWER[second]
        after = np.zeros(len(values), dtype=bool)
        after[1:] = kinds[:-1] == NUMBER
        if after.any():
            spots = np.flatnonzero(after & (kinds == 0))
            kinds[spots[np.isin(values[spots], _UNIT_WORDS)]] = UNIT
    return [_merged(values, np.where(names, NAME, kinds), first)
            for names in (np.zeros(len(values), dtype=bool), capitals & ~opens, capitals)]


def _merged(values: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> Templates:
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (kinds[1:] == 0) | (kinds[1:] == UNIT) | (kinds[1:] != kinds[:-1])
    keep[first[:-1][first[:-1] < len(values)]] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    kinds, values = kinds[keep], values[keep]
    return Templates(np.where(kinds > 0, _PLACEHOLDER[kinds], values), kinds, values, total[first])


class LeakIndex:
    """Hashed template runs of benchmark items, by run length."""

    def __init__(self, ids: list[int], texts: pa.Array, least_cover: float = 0.5, least_run: int = 50):
        self.least_cover, self.long_run = least_cover, max(1, least_run - WINDOW + 1)
        self.ids = ids * 3  # once for each reading of names
        self.runs = np.zeros(len(self.ids), dtype=np.int64)
        found = defaultdict(list)
        self.items: list[Templates] = []
        read = [(a, b, templates(data, bounds)) for a, b, data, bounds in text_slices(texts)]
        for a, b, t in [(a + k * len(ids), b + k * len(ids), t[k]) for k in range(3) for a, b, t in read]:
            for i in range(a, b):
                own = slice(t.bounds[i - a], t.bounds[i - a + 1])
                item = Templates(t.words[own], t.kinds[own], t.values[own], np.zeros(0))
                self.items.append(item)
                size = min(WINDOW, len(item.words))
                if size == WINDOW or size and i < 2 * len(ids):  # "Paris" alone must not stand for any name
                    hashes = windows(item.words, size)
                    self.runs[i] = len(hashes)
                    found[size].append((hashes, np.full(len(hashes), i), np.arange(len(hashes))))
        self.least = np.minimum(least_cover * self.runs, self.long_run)  # runs that a copy of each item has
        self.dropped = np.zeros(len(self.ids), dtype=np.int64)
        self.tables = {}
        for size, parts in found.items():
            hashes, item, place = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            hashes, item, place = hashes[order], item[order], place[order]
            kept = self._without_shared(hashes, item)
            hashes, item, place = hashes[kept], item[kept], place[kept]
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[hashes >> np.uint64(42)] = True
            self.tables[size] = (maybe, hashes, item, place)

    def _without_shared(self, hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Leave out each item's most shared runs, as long as a copy needs one more."""
        _, at, count = np.unique(hashes, return_inverse=True, return_counts=True)
        sharers = count[at]
        order = np.lexsort((-sharers, item))
        nth = np.empty(len(item), dtype=np.int64)
        nth[order] = np.arange(len(item)) - np.searchsorted(item[order], item[order])
        out = (sharers > SHARED) & (nth < np.ceil(self.least[item]) - 1)
        self.dropped += np.bincount(item[out], minlength=len(self.dropped))
        return ~out

    def leaks(self, readings: list[Templates], least_agreement: float) -> Iterator[tuple]:
        """(text, item, share of the item's runs found, agreement of its slots)"""
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for t, row, i, spots, places in ((t, *hits) for t in readings for hits in self._hits(t)):
            if best.get((row, self.ids[i])) == (1.0, 1.0):
                continue
            for own in _occurrences(spots, places, len(self.items[i].words), self.least[i], self.long_run):
                cover = len(np.unique(places[own])) / int(self.runs[i])
                if cover >= self.least_cover or _longest_run(spots[own], places[own]) >= self.long_run:
                    agreement = self._agreement(t, i, spots[own], places[own])
                    if agreement >= least_agreement:
                        best[row, self.ids[i]] = max(best.get((row, self.ids[i]), (0.0, 0.0)), (cover, agreement))
                        if best[row, self.ids[i]] == (1.0, 1.0):
                            break
        for (row, item_id), found in best.items():
            yield row, item_id, *found

    def _hits(self, t: Templates) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Per text and item with enough runs in common: where these are in the
        text and in the item, ordered by the distance between the two."""
        for size, (maybe, hashes, item, place) in self.tables.items():
            runs = windows(t.words, size)
            spots = np.flatnonzero(maybe[runs >> np.uint64(42)])
            low = np.searchsorted(hashes, runs[spots])
            count = np.searchsorted(hashes, runs[spots], side="right") - low
            text = np.searchsorted(t.bounds, spots, side="right") - 1
            count[spots + size > t.bounds[np.minimum(text + 1, len(t.bounds) - 1)]] = 0
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            spot, row, own, at = np.repeat(spots, count), np.repeat(text, count), item[entry], place[entry]
            order = np.lexsort((at, spot - at, own, row))
            spot, row, own, at = spot[order], row[order], own[order], at[order]
            new = np.ones(len(row) + 1, dtype=bool)
            new[1:-1] = (row[1:] != row[:-1]) | (own[1:] != own[:-1])
            cuts = np.flatnonzero(new) if len(row) else np.zeros(1, dtype=np.int64)
            enough = np.diff(cuts) >= (self.least - self.dropped)[own[cuts[:-1]]]
            for a, b in zip(cuts[:-1][enough].tolist(), cuts[1:][enough].tolist()):
                i = int(own[a])
                if not self.dropped[i]:
                    yield int(row[a]), i, spot[a:b], at[a:b]
                    continue
                spots, places = self._all_hits(runs[t.bounds[row[a]]:max(t.bounds[row[a]], t.bounds[row[a] + 1] - size + 1)], i, size)
                if len(spots) >= self.least[i]:
                    yield int(row[a]), i, spots + t.bounds[row[a]], places

    def _all_hits(self, runs: np.ndarray, i: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where one text and one item have runs in common, in the order of ``_hits``."""
        own = windows(self.items[i].words, size)
        order = np.argsort(own, kind="stable")
        low, high = (np.searchsorted(own[order], runs, side=side) for side in ("left", "right"))
        count = high - low
        places = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        spots = np.repeat(np.arange(len(runs)), count)
        order = np.lexsort((places, spots - places))
        return spots[order], places[order]

    def _agreement(self, t: Templates, i: int, spots: np.ndarray, places: np.ndarray) -> float:
        """Distinct values in the item's slots, as a share of the distinct pairs
        of such a value and the document's value in its place."""
        item = self.items[i]
        step = np.arange(min(WINDOW, len(item.words)))
        own, other = places[:, None] + step, spots[:, None] + step
        slots = item.kinds[own] > 0
        pairs = set(zip(item.values[own[slots]].tolist(), t.values[other[slots]].tolist()))
        return len({value for value, _ in pairs}) / len(pairs) if pairs else 1.0


def _unbroken(spots: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where stretches of successive hits begin, and the number of hits."""
    return np.concatenate([[0], np.flatnonzero((np.diff(spots) != 1) | (np.diff(places) != 1)) + 1, [len(spots)]])


def _longest_run(spots: np.ndarray, places: np.ndarray) -> int:
    return int(np.diff(_unbroken(spots, places)).max())


def _occurrences(spots: np.ndarray, places: np.ndarray, length: int, least: float, long_run: int
                 ) -> Iterator[np.ndarray | slice]:
    """The hits of each copy of an item of ``length`` words in a text.

    In an unchanged copy all hits have one distance between text and item. Added
    or missing words shift it, but other copies are about a length away: so hits
    within half a length of a frequent distance are a copy too, each run of the
    item at the nearest place. Then come all hits, for a copy in scattered parts, and
    each stretch of at least ``long_run`` successive hits by itself."""
    shift = spots - places
    shifts, first, count = np.unique(shift, return_index=True, return_counts=True)
    for k in np.flatnonzero(count >= least).tolist():
        yield slice(int(first[k]), int(first[k] + count[k]))
    if len(shifts) > 1:
        ends, free = np.append(first, len(shift)), np.ones(len(shifts), dtype=bool)
        for k in np.argsort(-count, kind="stable").tolist():
            if free[k]:
                a, b = np.searchsorted(shifts, [shifts[k] - length // 2, shifts[k] + length // 2 + 1])
                free[a:b] = False
                near = np.arange(ends[a], ends[b])
                if len(near) >= least:
                    near = near[np.lexsort((np.abs(shift[near] - shifts[k]), places[near]))]
                    yield near[np.unique(places[near], return_index=True)[1]]
        yield slice(None)
    cuts = _unbroken(spots, places)
    for k in np.flatnonzero(np.diff(cuts) >= long_run).tolist():
        yield slice(int(cuts[k]), int(cuts[k + 1]))


def _indexes(benchmark: DataFrame, part_items: int, item_column: str, text_column: str, least_cover: float, least_run: int
             ) -> Iterator[Broadcast]:
    """The benchmark's look-up tables, each of a bounded number of items."""
    items = benchmark.select(benchmark[item_column].cast("bigint").alias("id"), benchmark[text_column].alias("text"))
    items = items.where("id is not null and text is not null")
    parts = max(1, -(-items.count() // part_items))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            LeakIndex(own.column("id").to_pylist(), own.column("text").combine_chunks(), least_cover, least_run))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cover: float = 0.5, least_agreement: float = 0.6,
               least_run: int = 50, part_items: int = 50_000, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it leaks: doc_id, item_id,
    the share of the item's runs found, and how well its slots agree."""
    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))

    def search(index: Broadcast) -> DataFrame:
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, _, data, bounds in text_slices(batch.column(1)):
                    found = list(index.value.leaks(templates(data, bounds), least_agreement))
                    if found:
                        row, item, cover, agreement = zip(*found)
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": batch.column(0).take(pa.array([a + r for r in row])),
                            "item_id": pa.array(item, pa.int64()), "cover": pa.array(cover, pa.float64()),
                            "slot_agreement": pa.array(agreement, pa.float64())})

        return rows.mapInArrow(look_up, "doc_id bigint, item_id bigint, cover double, slot_agreement double")

    return reduce(DataFrame.unionByName, map(search, _indexes(benchmark, part_items, item_column, item_text_column, least_cover, least_run)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_cover: float = 0.5, least_agreement: float = 0.6,
               least_run: int = 50, part_items: int = 50_000, text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, unchanged."""

    def without(rows: DataFrame, index: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for a, _, data, bounds in text_slices(batch.column(text_column)):
                    for row, *_ in index.value.leaks(templates(data, bounds), least_agreement):
                        clean[a + row] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(keep, docs.schema)

    return reduce(without, _indexes(benchmark, part_items, item_column, item_text_column, least_cover, least_run), docs)
