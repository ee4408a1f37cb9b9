"""Removal of passages that repeat earlier text.

A window is ``WINDOW`` successive words of one document. The words of a document that are covered by
windows which also start earlier (in a document with a smaller id, or further up) are removed.

Equal windows must meet, but not all text: each window is led by the least hash of its runs of
``ANCHOR`` words. Only windows whose leader occurs twice in all documents go on, in pieces that share
a leader. Shards of leaders then build a compressed full-text index of their pieces and match the
windows of each piece against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.llm.fm_index import WordIndex
from patchwell.llm.hashing import run_hashes, words

WINDOW = 20
ANCHOR = 6
#: Words that a shard's index holds before the next one is begun, and contents that a task remembers.
SHARD_WORDS = 1 << 20
REMEMBERED = 200_000


def leaders(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leader, first window and number of windows of each stretch of windows with one leader."""
    if len(hashes) < WINDOW:
        return (np.empty(0, dtype=np.int64),) * 3
    anchors = run_hashes(hashes, ANCHOR)
    place, width, full = np.arange(len(anchors)), 1, WINDOW - ANCHOR + 1
    while width < full:
        step = min(width, full - width)
        left, right = place[:-step], place[step:]
        place = np.where(anchors[right] < anchors[left], right, left)
        width += step
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    return anchors[place[begins]].view(np.int64), begins, np.diff(begins, append=len(place))


def _find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, ids = [], batch.column("id").to_numpy()
        for doc, text in zip(ids, batch.column("text")):
            leader, begin, count = leaders(words(text.as_py() or b"")[2])
            found.append((leader, np.full(len(leader), doc), (begin << 8) | count))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["leader", "id", "place"])


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by leader, those whose leader stands in more than one row."""
    names, held = ["leader", "id", "place"], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(n).to_numpy() for n in names]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held[0], columns)]
        leader = columns[0]
        same = leader[1:] == leader[:-1]
        keep = np.concatenate([[held is not None and held[1]], same]) | np.concatenate([same, [False]])
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][keep[:-1]]) for c in columns], names)
        held = [c[-1:] for c in columns], bool(keep[-1])
    if held is not None and held[1]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names)


PIECE = "leader long, id long, begin long, count long, words binary"
_PIECE = pa.schema([("leader", pa.int64()), ("id", pa.int64()), ("begin", pa.int64()), ("count", pa.int64()), ("words", pa.binary())])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with their word hashes. Copies of a piece that this task saw further up carry none: they are repeated."""
    first: dict[bytes, tuple[int, int]] = {}
    for batch in batches:
        rows, places = [], batch.column("places")
        for doc, text, found in zip(batch.column("id").to_pylist(), batch.column("text"), places):
            hashes = words(text.as_py() or b"")[2]
            for leader, place in zip(found.values.field("leader").to_numpy().tolist(), found.values.field("place").to_numpy().tolist()):
                begin, count = place >> 8, place & 255
                piece = hashes[begin:begin + count + WINDOW - 1].tobytes()
                seen = first.get(piece)
                if seen and seen < (doc, begin):
                    rows.append((doc ^ begin, doc, begin, count, None))
                    continue
                if len(first) < REMEMBERED:
                    first[piece] = doc, begin
                rows.append((leader, doc, begin, count, piece))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)] if rows
                                         else [pa.array([], f.type) for f in _PIECE], schema=_PIECE)


def repeated_windows(doc: np.ndarray, begin: np.ndarray, count: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of every window of the pieces that also starts earlier in one of them."""
    lengths = count + WINDOW - 1
    ends = np.cumsum(lengths + 1)
    hashes = np.frombuffer(b"\0\0\0\0\0\0\0\0".join(pieces) + b"\0" * 8, dtype=np.uint64)
    text = np.unique(hashes, return_inverse=True)[1]
    piece = np.repeat(np.arange(len(pieces)), count)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    window, content = WordIndex(text).repeated((ends - lengths - 1)[piece] + offset, WINDOW)
    doc, place = doc[piece[window]], (begin[piece] + offset)[window]
    order = np.lexsort((place, doc, content))
    content, doc, place = content[order], doc[order], place[order]
    head = np.maximum.accumulate(np.where(np.diff(content, prepend=-1) != 0, np.arange(len(content)), 0))
    later = (doc != doc[head]) | (place != place[head])
    return doc[later], place[later]


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges to remove, from pieces sorted by leader; a shard ends between two leaders."""
    held: list[pa.RecordBatch] = []

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        known = rows.filter(rows.column("words").is_null())
        doc, begin, count = (known.column(c).to_numpy() for c in ("id", "begin", "count"))
        rows = rows.filter(rows.column("words").is_valid()).sort_by([("id", "ascending"), ("begin", "ascending")])
        if rows.num_rows:
            ids, begins, counts = (rows.column(c).to_numpy() for c in ("id", "begin", "count"))
            pieces = rows.column("words").to_pylist()
            first: dict[bytes, int] = {}
            origin = np.array([first.setdefault(piece, i) for i, piece in enumerate(pieces)])
            copy = (ids != ids[origin]) | (begins != begins[origin])
            doc, begin, count = (np.concatenate([a, b[copy]]) for a, b in ((doc, ids), (begin, begins), (count, counts)))
            own = np.fromiter(first.values(), dtype=np.int64)
            d, p = repeated_windows(ids[own], begins[own], counts[own], [pieces[i] for i in own])
            order = np.lexsort((p, d))
            d, p = d[order], p[order]
            head = np.flatnonzero(np.concatenate([[True], (np.diff(d) != 0) | (np.diff(p) > 1)])[:len(d)])
            last = np.concatenate([head[1:] - 1, [len(d) - 1]])[:len(head)]
            doc, begin = np.concatenate([doc, d[head]]), np.concatenate([begin, p[head]])
            count = np.concatenate([count, p[last] - p[head] + 1])
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array((begin << 32) | (begin + count + WINDOW - 1))], ["id", "range"])

    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.column("words").nbytes // 8
        if size >= SHARD_WORDS:
            table = pa.Table.from_batches(held)
            leader = table.column("leader").to_numpy()
            cut = int(np.searchsorted(leader, leader[-1]))
            if cut:
                yield ranges(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.column("words").slice(0).nbytes for b in held) // 8
    if held:
        yield ranges(pa.Table.from_batches(held))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``id, range`` of words to remove from ``docs`` (``id``, binary ``text``); a range is begin * 2^32 + end."""
    found = docs.mapInArrow(_find_leaders, "leader long, id long, place long")
    repeated = found.repartition("leader").sortWithinPartitions("leader") \
        .mapInArrow(_keep_repeated, "leader long, id long, place long")
    places = repeated.groupBy("id").agg(F.collect_list(F.struct("leader", "place")).alias("places"))
    pieces = docs.join(places, "id").mapInArrow(_cut_pieces, PIECE)
    return pieces.repartition("leader").sortWithinPartitions("leader").mapInArrow(_search_shards, "id long, range long")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            kept = (text.as_py() or b"").split()
            total, end = len(kept), len(kept)
            for r in sorted(ranges or [], reverse=True):
                begin, stop = r >> 32, min(r & 0xFFFFFFFF, end)
                if begin < stop:
                    del kept[begin:stop]
                    end = begin
                end = min(end, begin)
            out.append((total, total - len(kept), b" ".join(kept)))
        columns = list(zip(*out)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary())))],
            ["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (the kept words joined by spaces) for each row of ``docs``.

    Words are runs of anything but ASCII white space. Null texts have none. Rows with the same
    ``doc_id`` must be copies and are treated alike; a null ``doc_id`` counts as the smallest.
    """
    least = -(1 << 63)
    rows = docs.select(F.coalesce("doc_id", F.lit(least)).alias("id"), F.col("text").cast("binary").alias("text"))
    ranges = repeated_ranges(rows).groupBy("id").agg(F.collect_list("range").alias("ranges"))
    return rows.join(ranges, "id", "left").mapInArrow(_remove, "id long, n_words long, n_removed long, kept binary") \
        .select(F.when(F.col("id") != least, F.col("id")).alias("doc_id"), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, removed words and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
