"""Join helpers for a batch that is small next to the master tables.

A correction batch is usually tiny next to the masters, but neither side has a fixed size. Every
broadcast here rests on a proven bound: the batch's rows and text are measured once against a limit
(``fits``), and every key set and per-key lookup derived from the batch has at most that many
rows. Above the limit the joins shuffle both sides and adaptive execution splits skewed
partitions. Masters are first cut down to the batch's keys, so a lookup reads the master once and
ships only the matching rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Bytes of text per row, on average, that a side of ``max_rows`` rows may hold to be broadcast.
TEXT_BYTES_PER_ROW = 64


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` is small enough to broadcast: at most ``max_rows`` rows and a like amount of text.

    One distributed aggregate measures both.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)).cast("long") for name, kind in df.dtypes if kind == "string"]
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(sum(texts, F.lit(0).cast("long"))), F.lit(0))).first()
    return rows <= max_rows and size <= max_rows * TEXT_BYTES_PER_ROW


def lookup_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str,
                small: bool) -> DataFrame:
    """Join ``right`` into ``left``, broadcasting ``right`` when its size is proven small."""
    return left.join(F.broadcast(right) if small else right, on, how)


def restrict_to_keys(master: DataFrame, batch_keys: DataFrame, on: Sequence[str], small: bool) -> DataFrame:
    """Master rows whose key occurs in the batch (a semi join on the batch keys).

    A small key set is broadcast as it is: a semi join ignores repeated keys, so no shuffle is
    spent on removing them. A large one is deduplicated first (partial aggregation makes a hot
    key cheap) before both sides shuffle.
    """
    keys = batch_keys.select(*on).dropna()
    return lookup_join(master, keys if small else keys.distinct(), list(on), "left_semi", small)


def left_lookup(batch: DataFrame, lookup: DataFrame, on: Sequence[str], small: bool) -> DataFrame:
    """Left join of a per-key lookup into the batch, keeping the batch's row count.

    ``lookup`` must hold at most one row per key. When it is small it is broadcast and the batch
    is not shuffled. Otherwise both sides shuffle on the key:

    * rows with a NULL key cannot match, but hashing them all alike would send them to one
      reducer; they get a nonzero salt instead (the lookup side's salt is 0), which spreads them
      over all partitions and keeps them unmatched, in the same single pass;
    * a key that holds a large share of the batch lands in one partition; adaptive execution
      (``spark.sql.adaptive.skewJoin.enabled``) splits that partition into several tasks and
      repeats the lookup's matching rows for each, which is the salting of a hot key done at run
      time with measured sizes.
    """
    on = list(on)
    if small:
        return batch.join(F.broadcast(lookup), on, "left")
    any_null = F.lit(False)
    for c in on:
        any_null = any_null | F.col(c).isNull()
    salt = F.when(any_null, F.pmod(F.xxhash64(*[F.col(c) for c in batch.columns]), F.lit(1023)) + 1) \
        .otherwise(F.lit(0)).cast("int")
    salted = batch.withColumn("_null_salt", salt)
    return salted.join(lookup.withColumn("_null_salt", F.lit(0)), [*on, "_null_salt"], "left") \
        .drop("_null_salt")
