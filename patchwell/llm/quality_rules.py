"""Keeping texts that read like trusted ones.

Two steps decide on each text. Base rules refuse very short texts and texts made of repeated
passages. For the rest, n-grams (pairs of neighbouring words, each by its last three characters) are
hashed into buckets. Their counts over trusted texts and over the whole corpus give two multinomials,
and a text's score is its mean log-likelihood ratio per n-gram, so that long and short texts compare.
Word endings carry inflection, punctuation and case, and are few enough to be counted well in a small
trusted set.

The least score to keep is set by trusted texts whose n-grams were not counted: all but
``REFUSED_SHARE`` of them pass. Everything runs as built-in expressions on whole texts.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwell.operators.joins import fits, left_lookup, lookup_join

#: A power of two. The two counts of each bucket are all that the driver reads.
BUCKETS = 1 << 16
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Of the trusted texts, one in so many sets the threshold instead of being counted.
HELD_OUT = 4
REFUSED_SHARE = 0.001
#: Scores are rounded to steps of this size where the threshold is set.
STEP = 0.001
#: Trusted ids are sent to all tasks up to this number, and joined by a shuffle beyond it.
BROADCAST_ROWS = 2_000_000
MEASURES = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def with_words(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns, ``text`` and its ``words``; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return docs.select(*kept, text.alias("text"), words.alias("words"))


def _after(column: str, steps: int) -> Column:
    """The elements of an array from the one at ``steps`` on."""
    return F.slice(column, steps + 1, F.greatest(F.size(column), F.lit(1)))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in runs of eight words that the text holds more than once.

    Runs are compared by 64-bit hashes, made from those of two and four words. They are sorted only in
    texts where one recurs, and covered words are then counted from left to right, so a long text
    of copies costs little more than others.
    """
    rows = rows.withColumn("_runs", F.transform("words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):
        rows = rows.withColumn("_runs", F.zip_with("_runs", _after("_runs", width), lambda a, b: F.xxhash64(a, b)))
    rows = rows.withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_runs") - 7, F.lit(0))))
    placed = F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(placed)))

    def same(run: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["run"] == run, F.lit(False))

    recurring = F.filter("_sorted", lambda x, i: same(x["run"], i - 1) | same(x["run"], i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(recurring, lambda x: x["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct((at + 8).alias("end"), (seen["words"] + at + 8 - F.greatest(seen["end"], at)).alias("words")),
        lambda seen: seen["words"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_runs", "_sorted")


def with_base_rules(rows: DataFrame) -> DataFrame:
    """Add the measures of the base rules and ``base_failed`` to rows of ``with_words``.

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``#*$%&|<>``, and ``n_dup_lines``
    lines with a word that equal an earlier line of the text.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = with_repeated_words(rows).withColumn("_lines", lines).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("_lines")


def with_pairs(rows: DataFrame) -> DataFrame:
    """Add ``pairs``: the bucket of each word's ending together with the next one's."""
    rows = rows.withColumn("_ends", F.transform(
        "words", lambda w: F.xxhash64(F.substring(w, -3, 3)).bitwiseAND(F.lit(BUCKETS - 1))))
    pairs = F.zip_with(F.slice("_ends", 1, F.greatest(F.size("_ends") - 1, F.lit(0))), _after("_ends", 1),
                       lambda a, b: (a * 32003 + b).bitwiseAND(F.lit(BUCKETS - 1)))
    return rows.withColumn("pairs", pairs).drop("_ends")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float] | None:
    """Per bucket, how much likelier its pairs are in ``trusted`` texts than in all; None if these have none.

    ``trusted`` holds distinct ``doc_id``. Every bucket counts as seen once more than it was.
    """
    flagged = left_lookup(docs.select("doc_id", "text"), trusted.withColumn("trusted", F.lit(True)), ["doc_id"],
                          fits(trusted, BROADCAST_ROWS))
    counts = with_pairs(with_words(flagged, "trusted")).select("trusted", F.explode("pairs").alias("bucket")) \
        .groupBy("bucket").agg(F.count("trusted").alias("trusted"), F.count(F.lit(1)).alias("all")).collect()
    in_trusted, in_all = sum(r["trusted"] for r in counts), sum(r["all"] for r in counts)
    if not in_trusted:
        return None
    shift = math.log((in_all + BUCKETS) / (in_trusted + BUCKETS))
    ratios = [shift] * BUCKETS
    for r in counts:
        ratios[r["bucket"]] = math.log((r["trusted"] + 1) / (r["all"] + 1)) + shift
    return ratios


def with_score(rows: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``score``, the mean log ratio of a text's pairs (0 without any), to rows of ``with_words``."""
    # one text constant, turned into an array when the plan is made
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("pairs", F.lit(0.0), lambda done, bucket: done + F.get(table, bucket))
    return with_pairs(rows).withColumn("score", total / F.greatest(F.size("pairs"), F.lit(1))).drop("pairs")


def least_score(scored: DataFrame, refused_share: float = REFUSED_SHARE) -> float | None:
    """The score that all but ``refused_share`` of the rows reach; None without rows."""
    steps = sorted(tuple(r) for r in scored.groupBy(F.floor(F.col("score") / STEP).alias("step")).count().collect())
    refused = refused_share * sum(count for _, count in steps)
    for step, count in steps:
        refused -= count
        if refused < 0:
            return step * STEP
    return None


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, the measures of the base rules, ``base_failed``, ``score`` and ``kept`` for each row of ``docs``.

    ``trusted`` holds the ``doc_id`` of texts that are known to be good; repeated ids count once, null ones
    not at all. Rows of ``docs`` with the same id are judged one by one. Without trusted texts, or with too few
    to set a threshold, the base rules alone decide.
    """
    trusted = trusted.select("doc_id").dropna().distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    ratios = log_ratios(docs, trusted.where(~held_out))
    rows = with_base_rules(with_words(docs, "doc_id"))
    if ratios is None:
        return rows.select(*MEASURES, F.lit(0.0).alias("score"), (~F.col("base_failed")).alias("kept"))
    judges = trusted.where(held_out)
    read = lookup_join(docs.select("doc_id", "text"), judges, "doc_id", "left_semi", fits(judges, BROADCAST_ROWS))
    least = least_score(with_score(with_words(read).where(F.size("words") >= LEAST_WORDS), ratios))
    reached = F.lit(True) if least is None else F.col("score") >= least
    return with_score(rows, ratios).select(*MEASURES, "score", (~F.col("base_failed") & reached).alias("kept"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept; texts labelled as good are the trusted ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1"))
