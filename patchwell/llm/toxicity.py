"""Toxicity of texts whose writers may hide words.

Hidden words are restored first, as through a noisy channel: a suspicious stretch (digits or signs
for letters, letters spaced out, letters repeated) becomes a lattice of the letters each character
may stand for, and the Viterbi path through it is the likeliest under a character trigram model of
all documents. What cannot be told from the characters, such as whether a last sign is a letter or a
letter belongs there twice, is read both ways. Texts are then scored with all these readings by
telling words and word stems, learnt from labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.llm.hashing import LETTER, stem_features
from patchwell.llm.storage import stored

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "€": "e", "£": "l"}
SPACED = re.compile(r"[^\W_](?:[ ._\-*][^\W_]){2,}(?![^\W_])")
REPEATED = re.compile(r"(.)\1+", re.DOTALL)
#: What ends a word for certain: neither a letter, nor a sign for one, nor a filler.
APART = re.compile(r"[^\w ._\-" + re.escape("".join(LOOKALIKES)) + "]+")
#: Repeated characters of a word that are read once and twice in every combination; with more, all of them
#: are read once, all twice, and each as is likeliest.
MOST_REPEATED = 4
#: Letters of the longest word that is looked for before signs at the end of a stretch.
LONGEST_WORD = 40
SYMBOLS = 64
#: Costs, as negative log-likelihoods, of writing a sign for a letter, a filler, and a letter again.
SIGN_COST, FILLER_COST, REPEAT_COST = 1.0, 0.1, 0.7

#: Labelled documents to learn from, at most; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
LEAST_SUPPORT = 2
LEAST_SURETY = 0.3
PRIOR_ROWS = 3.0

_SIGN, _FILLER = np.zeros(0x3000, dtype=bool), np.zeros(0x3000, dtype=bool)
_SIGN[[ord(c) for c in LOOKALIKES]] = _FILLER[[ord(c) for c in " ._-*"]] = True
_DIGIT = np.isin(np.arange(0x3000), [ord(c) for c in "0123456789"])
_GAP = np.array([chr(c).isspace() for c in range(0x3001)])
_SYMBOL = np.full(0x250, SYMBOLS - 1, dtype=np.uint32)
for _c in range(0x250):
    _low = chr(_c).lower()[0]
    if not chr(_c).isalpha():
        _SYMBOL[_c] = 0
    elif "a" <= _low <= "z":
        _SYMBOL[_c] = ord(_low) - 96
    elif 0xDF <= ord(_low) <= 0xFF:
        _SYMBOL[_c] = 27 + ord(_low) - 0xDF


def _runs_with(member: np.ndarray, marks: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of ``member`` that holds a mark."""
    edges = np.flatnonzero(member[1:] != member[:-1]) + 1
    runs = np.unique(np.searchsorted(edges[::2], np.flatnonzero(marks & member), "right")) - 1
    return list(zip(edges[::2][runs].tolist(), edges[1::2][runs].tolist()))


def suspicious_words(text: str) -> set[str]:
    """Words with a sign beside a letter or another sign, with a repeated letter, and rows of single letters.

    Digits beside digits only are a number.
    """
    points = np.frombuffer(f" {text}    ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    p = np.minimum(points, 0x2FFF)
    letter, sign, digit = LETTER[p], _SIGN[p], _DIGIT[p]
    twice, signs = np.zeros(len(p), dtype=bool), np.zeros(len(p), dtype=bool)
    twice[1:] = letter[1:] & (p[1:] == p[:-1])
    beside = (sign[1:] & (letter | sign)[:-1] | (letter | sign)[1:] & sign[:-1]) & ~(digit[1:] & digit[:-1])
    signs[1:] = beside
    found = _runs_with(letter, twice) + _runs_with(~_GAP[np.minimum(points, 0x3000)], signs)
    words = {text[a - 1:b - 1] for a, b in found}
    alone, done = letter[1:-1] & ~letter[:-2] & ~letter[2:], 0
    for a in np.flatnonzero(alone[:-4] & alone[2:-2] & alone[4:] & _FILLER[p[2:-4]] & _FILLER[p[4:-2]]).tolist():
        row = SPACED.match(text, a) if a >= done and (a == 0 or text[a - 1].isspace()) else None
        if row:
            words.add(row[0])
            done = row.end()
    return words


def trigram_counts(text: str) -> np.ndarray:
    """How often each three symbols follow each other; anything but a letter is symbol 0."""
    points = np.frombuffer(f"  {text}  ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    s = _SYMBOL[np.minimum(points, 0x24F)]
    return np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a symbol after two others, from the texts of all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            for i in range(0, len(texts), 64):
                total += trigram_counts("  ".join(texts[i:i + 64]))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS ** 3)
    for gram, n in rows:
        counts[gram] = n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 0.1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5))


def _spelled(last: tuple | None, most: int | None) -> str:
    """The letters up to ``last``; with ``most``, only those of its word, or none if it has more."""
    letters = []
    while last and not (most and (last[1] == " " or len(letters) > most)):
        letters.append(last[1])
        last = last[0]
    return "" if most and len(letters) > most else "".join(reversed(letters))


class Restorer:
    """Restores hidden words under a character model."""

    def __init__(self, table: np.ndarray):
        self.table, self.model = table, table.tolist()
        self.readings = lru_cache(maxsize=200_000)(self._readings)

    def __reduce__(self):
        return Restorer, (self.table,)

    def _decode(self, seen: str, repeats: bool = False, gaps: bool = False) -> set[str]:
        """The likeliest letters behind a stretch of lower-case letters, signs and fillers.

        Anything but letters at its end may also be left out, so there is one reading for each end.
        With ``repeats``, a character like the one before may stand for nothing; with ``gaps``, a filler
        may stand between two words.
        """
        # A path is its cost and its last letter, which refers to the one before.
        paths, found = {(0, 0): (0.0, None)}, set()
        least = max((i for i, c in enumerate(seen) if c.isalpha()), default=0)
        for i, c in enumerate(seen):
            steps: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            letters = c if c.isalpha() else LOOKALIKES.get(c, "")
            cost = 0.0 if c.isalpha() else SIGN_COST
            for (a, b), (loss, out) in paths.items():
                if not letters or c == "*":
                    if loss + FILLER_COST < steps.get((a, b), (1e9,))[0]:
                        steps[a, b] = (loss + FILLER_COST, out)
                    new = loss + FILLER_COST - self.model[a][b][0]
                    if gaps and b and new < steps.get((b, 0), (1e9,))[0]:
                        steps[b, 0] = (new, (out, " "))
                if repeats and i and c == seen[i - 1] and loss + REPEAT_COST < steps.get((a, b), (1e9,))[0]:
                    steps[a, b] = (loss + REPEAT_COST, out)
                for letter in letters:
                    s = int(_SYMBOL[min(ord(letter), 0x24F)])
                    new = loss + cost - self.model[a][b][s]
                    if new < steps.get((b, s), (1e9,))[0]:
                        steps[b, s] = (new, (out, letter))
            paths = steps
            if i >= least and not (i < 20 and seen[:i + 1].isdigit()):
                best = min(paths, key=lambda ab: paths[ab][0] - self.model[ab[0]][ab[1]][0])
                found.add(_spelled(paths[best][1], None if i == len(seen) - 1 else LONGEST_WORD))
        return found

    def _readings(self, word: str) -> str:
        """All readings of a suspicious word, with spaces between them."""
        found = set()
        for part in APART.split(word):
            pieces = REPEATED.split(part)
            repeated = pieces[1::2]
            if len(repeated) <= MOST_REPEATED:
                choices = product(*((c, c + c) for c in repeated))
            else:
                choices = [repeated, [c + c for c in repeated]]
                found |= self._decode(part, repeats=True)
            for choice in choices:
                pieces[1::2] = choice
                seen = "".join(pieces)
                found |= {seen} if seen.isalpha() else self._decode(seen)
                if any(c in " ._-" for c in seen):
                    found |= self._decode(seen, gaps=True)
        return " ".join(sorted(found))

    def restore(self, text: str) -> str:
        """``text`` in lower case, followed by the readings of its suspicious words and rows of single letters."""
        text = text.lower()
        return " ".join([text, *map(self.readings, suspicious_words(text))])


def learn(docs: DataFrame, labels: DataFrame, restorer: Restorer) -> dict[int, float]:
    """How surely a text with a word or stem is toxic, for the telling ones.

    Words are taken in turn, each time the one that accounts for most toxic texts not yet accounted
    for. So words that merely occur beside telling ones, as in copies of a text, gain nothing.
    """
    free = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0
    chosen = labels.where(free & F.col("toxic").isNotNull()).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(stem_features(restorer.restore(t.as_py() or ""))).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], ["toxic", "features"])


    rows = stored(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()
                  .mapInArrow(featured, "toxic int, features array<long>"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    hits, seen = F.sum("toxic"), F.count("*")
    found = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature") \
        .agg(hits.alias("hits"), ((hits + PRIOR_ROWS * share) / (seen + PRIOR_ROWS)).alias("surety")) \
        .where((F.col("hits") >= LEAST_SUPPORT) & (F.col("surety") >= LEAST_SURETY)) \
        .orderBy("feature").toArrow()
    telling, surety = (found.column(c).to_numpy() for c in ("feature", "surety"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.searchsorted(telling, np.intersect1d(f.values.to_numpy(), telling)) for f in batch.column("features")]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.list_(pa.int64()))], ["places"])

    texts = [set(r[0]) for r in rows.where("toxic = 1").mapInArrow(places, "places array<long>").collect()]
    holders: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        for place in text:
            holders.setdefault(place, []).append(i)
    # Of features that tell the same texts, the longest stem counts, as it also meets a word's longer forms.
    preferred = np.array([2, 1, 3, 4])[telling & 3] if len(telling) else 0
    support = found.column("hits").to_numpy().astype(np.float64) + surety / 2 + preferred * 1e-6
    model = {}
    while len(support) and support.max() >= LEAST_SUPPORT:
        best = int(support.argmax())
        model[int(telling[best])] = float(surety[best])
        for i in holders[best]:
            for place in texts[i]:
                support[place] -= 1
            texts[i] = set()
    return model


def score_texts(docs: DataFrame, restorer: Restorer, model: dict[int, float]) -> DataFrame:
    """``doc_id, score`` for each row: 0 to 1, higher for texts likelier to be toxic.

    The score is that of the surest telling word, raised a little by further ones. Empty and null
    texts, and texts without telling words, score 0.
    """
    known = np.sort(np.array(list(model), dtype=np.int64))
    surety = np.array([model[k] for k in known.tolist()])
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[known & 0xFFFF] = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = stem_features(restorer.restore(text.as_py() or "")).view(np.int64)
                sure = np.sort(surety[np.isin(known, found[maybe[found & 0xFFFF]])])
                scores.append(1 - (1 - sure[-1]) * np.prod(1 - 0.2 * sure[:-1]) if len(sure) else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all ``docs``, with a character model of their texts and words learnt from ``labels``."""
    restorer = Restorer(character_model(docs))
    return score_texts(docs, restorer, learn(docs, labels, restorer))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of held-out documents are not learnt from."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity_scores(docs, labels).select(
        "doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
