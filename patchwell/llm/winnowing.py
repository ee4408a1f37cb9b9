"""Document fingerprints by winnowing.

All runs of ``GRAM`` code points are hashed. Of every ``WINDOW`` successive hashes the least is
kept, the rightmost one on ties, with its position. Two texts that share ``GRAM + WINDOW - 1``
successive code points therefore share a fingerprint entry.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

GRAM = 16
WINDOW = 32
SLICE = 1 << 20
#: Rows whose texts and fingerprints a task holds as Python objects at once.
ROWS = 256
ENTRY = np.dtype([("hash", "<u4"), ("position", "<u4")])


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of ``GRAM`` (a power of two) code points, by doubling."""
    hashes, width, factor = points.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        hashes = hashes ^ (hashes >> np.uint64(31))
        factor, width = (factor * factor + 2) % 2**64, width * 2
    return (hashes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)


def winnow(text: str) -> np.ndarray:
    """The ``(hash, position)`` entries of a text in order of position.

    A text shorter than a gram is padded to one; an empty text has no entries. Long texts are
    worked through in slices that overlap by a window, so memory stays bounded.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(points):
        return np.empty(0, ENTRY)
    if len(points) < GRAM:
        points = np.pad(points, (0, GRAM - len(points)))
    found = []
    for begin in range(0, max(1, len(points) - GRAM - WINDOW + 2), SLICE):
        hashes = gram_hashes(points[begin:begin + SLICE + GRAM + WINDOW - 2])
        place = np.arange(begin, begin + len(hashes), dtype=np.uint64)
        least = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - place)
        width, full = 1, min(WINDOW, len(least))
        while width * 2 <= full:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < full:
            least = np.minimum(least[:width - full], least[full - width:])
        found.append(least[np.flatnonzero(np.diff(least, prepend=~least[:1]))])
    kept = np.unique(np.concatenate(found))
    entries = np.empty(len(kept), ENTRY)
    entries["hash"] = kept >> np.uint64(32)
    entries["position"] = np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))
    return np.sort(entries, order="position")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints; 1 if both are empty."""
    x, y = np.unique(a["hash"]), np.unique(b["hash"])
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both) if len(x) + len(y) else 1.0


def encoded(entries: np.ndarray) -> str:
    return base64.b64encode(entries.tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ENTRY)


@F.pandas_udf(StringType())
def _fingerprint(text: pd.Series) -> pd.Series:
    return text.map(lambda t: encoded(winnow(t or "")))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(decoded(x), decoded(y)) for x, y in zip(a, b)], dtype="float64")


def fingerprint(text: Column | str) -> Column:
    """The winnowed fingerprint of a text column as base64; null texts count as empty."""
    return _fingerprint(F.col(text) if isinstance(text, str) else text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated likeness, 0 to 1, of the texts behind two non-null fingerprints."""
    return _likeness(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def _compared(batches: Iterable[pa.RecordBatch], text: str, others: list[str]) -> Iterator[pa.RecordBatch]:
    # rows in sequence often have a text in common
    fingerprinted = lru_cache(maxsize=2)(lambda t: winnow(t or ""))
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            part = batch.slice(begin, ROWS)
            columns = {name: part.column(name) for name in part.schema.names if name not in (text, *others)}
            prints, near = {name: [] for name in (text, *others)}, {name: [] for name in others}
            for row in zip(*(part.column(name) for name in (text, *others))):
                own = fingerprinted(row[0].as_py())
                prints[text].append(encoded(own))
                for name, value in zip(others, row[1:]):
                    other = fingerprinted(value.as_py())
                    prints[name].append(encoded(other))
                    near[name].append(likeness(own, other))
            columns |= {f"{name}_fingerprint": pa.array(found, pa.string()) for name, found in prints.items()}
            columns |= {f"near_{name}": pa.array(found, pa.float64()) for name, found in near.items()}
            yield pa.RecordBatch.from_pydict(columns)


def compare_fingerprints(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace texts by their fingerprints, and add how like each of ``others`` is to ``text``.

    The texts ``a`` and ``b`` become ``a_fingerprint``, ``b_fingerprint`` and, for each of ``others``, ``near_b``.
    All texts of a row are read in one pass, a few rows at a time, so that a task needs little memory.
    """
    schema = StructType([f for f in rows.schema.fields if f.name not in (text, *others)])
    for name in (text, *others):
        schema = schema.add(f"{name}_fingerprint", StringType())
    for name in others:
        schema = schema.add(f"near_{name}", DoubleType())
    return rows.mapInArrow(lambda batches: _compared(batches, text, others), schema)
