"""Finding benchmark items in documents, also with some words changed.

An item matches a window of as many words if few enough words must be inserted, deleted or replaced.
Such a window shares all but that many words with the item. Windows that do are found by counting
words, and each of them is checked for its exact edit distance, so no match is missed. Short items
match only if all their words stand there unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.llm.hashing import run_hashes, words

#: Edits that a match may need, as a share of the item's words.
MOST_EDITS = 0.2
#: Items of fewer words must stand in a text unchanged; with an edit, other short phrases would match.
LEAST_EDITED_WORDS = 8
#: Items that one pass over the documents looks for.
ITEMS_PER_PASS = 5_000
PASS_WORDS = 1 << 20
#: Words of the windows that are compared at a time.
BLOCK_WORDS = 1 << 19


def edit_distances(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Words to insert, delete or replace to turn each row of one array into that of the other."""
    place = np.arange(windows.shape[1] + 1)
    row = np.tile(place, (len(windows), 1))
    for i in range(items.shape[1]):
        best = np.full_like(row, i + 1)
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != items[:, i:i + 1]), out=best[:, 1:])
        row = np.minimum.accumulate(best - place, axis=1) + place
    return row[:, -1]


class ItemSearch:
    """Looks for items, given as ``(item_id, word hashes)``, in long runs of word hashes."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item in items:
            by_size.setdefault(len(item[1]), []).append(item)
        self.tables = [(size, np.array([i for i, _ in group]), np.stack([w for _, w in group]))
                       for size, group in sorted(by_size.items())]
        self.vocabulary = np.unique(np.concatenate([w for _, w in items]))
        self.sizes = np.zeros((len(self.tables), len(self.vocabulary) + 1), dtype=bool)
        for known, (_, _, hashes) in zip(self.sizes, self.tables):
            known[np.searchsorted(self.vocabulary, hashes)] = True
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.vocabulary & np.uint64(0xFFFF)] = True

    def _within_reach(self, number: np.ndarray, starts: np.ndarray, hashes: np.ndarray,
                      edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts of windows, and the items of which they hold enough words; no others can be within the edits."""
        size, rows = hashes.shape[1], max(1, BLOCK_WORDS // hashes.shape[1])
        own, place = np.searchsorted(self.vocabulary, hashes), np.arange(size)
        count = np.zeros(len(self.vocabulary) + 1, dtype=np.int32)
        for i in range(0, len(starts), rows):
            part = starts[i:i + rows]
            window = np.sort(number[part[:, None] + place], axis=1)
            new = np.diff(window, axis=1, prepend=-1) != 0
            again = place - np.maximum.accumulate(np.where(new, place, 0), axis=1)
            for which, item in enumerate(own):
                np.add.at(count, item, 1)
                near = part[(count[window] > again).sum(axis=1) >= size - edits]
                count[item] = 0
                if len(near):
                    yield near, np.full(len(near), which)

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Starts, size, item ids and edits of all matching windows, some at a time."""
        number = np.full(len(text), len(self.vocabulary))
        maybe = np.flatnonzero(self.maybe[text & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, text[maybe]), len(self.vocabulary) - 1)
        number[maybe] = np.where(self.vocabulary[at] == text[maybe], at, len(self.vocabulary))
        for known, (size, ids, hashes) in zip(self.sizes, self.tables):
            edits = int(size * MOST_EDITS)
            if len(text) < size:
                continue
            if size < LEAST_EDITED_WORDS:
                for starts, which in _copies(text, hashes):
                    yield starts, size, ids[which], np.zeros(len(starts), dtype=np.int64)
                continue
            held = np.zeros(len(text) + 1, dtype=np.int32)
            np.cumsum(known[number], out=held[1:])
            starts = np.flatnonzero(held[size:] - held[:-size] >= size - edits)
            for near, which in _gathered(self._within_reach(number, starts, hashes, edits), BLOCK_WORDS // size):
                distance = edit_distances(hashes[which], text[near[:, None] + np.arange(size)])
                fits = distance <= edits
                yield near[fits], size, ids[which[fits]], distance[fits]


def _copies(text: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of unchanged items, and which they are; equal items are all named."""
    size = hashes.shape[1]
    own = np.concatenate([run_hashes(item, size) for item in hashes])
    order, found = np.argsort(own), run_hashes(text, size)
    first, last = (np.searchsorted(own[order], found, side) for side in ("left", "right"))
    starts = np.flatnonzero(last > first)
    while len(starts):
        yield starts, order[first[starts]]
        first[starts] += 1
        starts = starts[last[starts] > first[starts]]


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer parts, of ``least`` pairs or more each but for the last."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= least:
            yield np.concatenate([a for a, _ in held]), np.concatenate([b for _, b in held])
            held, size = [], 0
    if held:
        yield np.concatenate([a for a, _ in held]), np.concatenate([b for _, b in held])


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    items = []
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        hashes = words(text.encode("utf-8", "surrogatepass"))[2]
        if len(hashes):
            items.append((item_id, hashes))
        if len(items) == ITEMS_PER_PASS:
            yield items
            items = []
    if items:
        yield items


MATCH = "doc_id long, item_id long, begin_word long, n_words long, edits long"


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The closest match of each benchmark item in each document that holds it.

    Returns ``doc_id, item_id, begin_word, n_words, edits``. Null texts hold nothing, and items without
    words are in no text. An item of a single word is in every document with that word. Large benchmarks
    take several passes.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for items in _passes(benchmark):
        search = docs.sparkSession.sparkContext.broadcast(ItemSearch(items))
        gap = np.zeros(max(len(w) for _, w in items), dtype=np.uint64)

        def matches(batches: Iterator[pa.RecordBatch], search=search, gap=gap) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held, size, best = [], 0, {}

                def look() -> None:
                    text = np.concatenate([part for _, h in held for part in (h, gap)])
                    begins = np.cumsum([0] + [len(h) + len(gap) for _, h in held])
                    for starts, n, items, edits in search.value.find(text):
                        at = np.searchsorted(begins, starts, "right") - 1
                        order = np.lexsort((starts, edits, items, at))
                        pairs = np.stack([at[order], items[order]])
                        first = order[np.any(np.diff(pairs, axis=1, prepend=-1 - pairs[:, :1]) != 0, axis=0)]
                        for d, item, edit, start in zip(*(c[first].tolist() for c in (at, items, edits, starts - begins[at]))):
                            key, match = (held[d][0], item), (edit, start, n)
                            best[key] = min(match, best.get(key, match))

                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    held.append((doc, words(text.as_py() or b"")[2]))
                    size += len(held[-1][1])
                    if size >= PASS_WORDS:
                        look()
                        held, size = [], 0
                if held:
                    look()
                out = [(doc, item, begin, n, edits) for (doc, item), (edits, begin, n) in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(5)],
                                                 ["doc_id", "item_id", "begin_word", "n_words", "edits"])

        part = rows.mapInArrow(matches, MATCH)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], MATCH) if found is None else found


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item and its place."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_items(docs, benchmark)
