"""Text quality from overlapping rules of thumb.

Rules vote good, bad or nothing on each text. Expectation-maximisation over all votes estimates how
reliable each rule is, and so how likely a text with given votes is good. A hashed linear model
learns these likelihoods from word endings and repeated words, and scores every text.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
#: Texts that the linear model is fitted to, about, at most; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
VOTERS = ("marks", "letters", "repeats", "variety", "lengths", "shouting", "prose")
#: How often each rule is taken to be right beforehand: a fault is a surer sign than the look of prose.
PRIOR_ACCURACY = np.array([0.95] * 6 + [0.8])


def _fault(found: Column) -> Column:
    return F.when(found, 0).otherwise(2).cast("int")


def with_votes(docs: DataFrame) -> DataFrame:
    """Add ``words`` and an array ``votes`` of 0 (bad), 1 (good) or 2 (no opinion) per rule."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = docs.withColumn("words", words).withColumn("_n", F.size("words")).withColumns({
        "_length": F.length(text),
        "_marks": F.regexp_count(text, F.lit(r"[#*%&$<>{}|~^_=\\]")),
        "_letters": F.regexp_count(text, F.lit(r"\p{L}+")),
        "_stops": F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")),
        "_capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "_again": F.size(F.filter(F.arrays_zip("words", F.slice("words", 2, F.greatest("_n", F.lit(1))).alias("next")),
                                  lambda p: p["words"] == p["next"])),
        "_kinds": F.size(F.array_distinct("words"))})
    n, mean = F.col("_n"), F.col("_length") / F.greatest("_n", F.lit(1))
    faults = [F.col("_marks") > 0.3 * n, F.col("_letters") < 0.6 * n, F.col("_again") > 0.2 * n,
              F.col("_kinds") < F.least(0.2 * n, 2 * F.sqrt(n)), (mean > 20) | (n == 0), F.col("_capitals") > 0.3 * n]
    prose = F.when(F.col("_stops").between(0.01 * n, 0.4 * n), 1).when((n >= 30) & (F.col("_stops") == 0), 0).otherwise(2)
    votes = F.array(*map(_fault, faults), prose.cast("int"))
    return rows.withColumn("votes", votes).drop("_n", "_length", "_marks", "_letters", "_stops", "_capitals", "_again", "_kinds")


def weigh_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each row of votes belongs to a good text.

    A rule's accuracy is the share of its votes that fit the texts' likelihoods, which in turn come
    from the accuracies; the two are estimated in turn. Good and bad are equally likely before the
    votes are seen. Each estimate is averaged with the prior one, as votes that nothing
    contradicts say nothing about a rule.
    """
    cast, accuracy = (votes != 2) * counts[:, None], PRIOR_ACCURACY
    for _ in range(rounds):
        trust = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-((votes == 1) @ trust - (votes == 0) @ trust)))
        right = np.where(votes == 1, good[:, None], 1 - good[:, None])
        accuracy = ((cast * right).sum(axis=0) + PRIOR_ACCURACY * (cast.sum(axis=0) + 1)) / (2 * cast.sum(axis=0) + 1)
    return good


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``terms``: the last three characters of each word, and a mark where a word repeats the one before."""
    ends = F.transform("words", lambda w: F.substring(w, -3, 3))
    again = F.transform("words", lambda w, i: F.when((i > 0) & (F.get("words", i - 1) == w), "again again").otherwise("new word"))
    return rows.withColumn("terms", F.concat(ends, again))


def train(rows: DataFrame) -> PipelineModel | None:
    """Fit the linear model to the votes on ``rows`` (see ``with_votes``); None if no row has words."""
    patterns = rows.where(F.size("words") > 0).groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return None
    votes = np.array([r["votes"] for r in patterns], dtype=np.int64).reshape(-1, len(VOTERS))
    good = weigh_votes(votes, np.array([r["count"] for r in patterns], dtype=float))
    table = rows.sparkSession.createDataFrame(
        [(r["votes"], float(g)) for r, g in zip(patterns, good)], "votes array<int>, good double")
    every = -(-sum(r["count"] for r in patterns) // TRAINING_ROWS)
    sample = rows.where((F.size("words") > 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)) \
        .select("words", "votes").join(F.broadcast(table), "votes")
    sides = F.explode(F.array(*[F.struct(F.lit(float(k)).alias("label"), w.alias("weight"))
                                for k, w in ((0, 1 - F.col("good")), (1, F.col("good")))]))
    labelled = with_features(sample).select("terms", sides.alias("side")).select("terms", "side.*").where("weight > 0.001")
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features", p=2.0),
        LogisticRegression(maxIter=40, regParam=1e-5, weightCol="weight", standardization=False)]).fit(labelled)


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, score, keep`` for each row; texts without words score 0, null texts count as empty."""
    rows = with_votes(docs.select("doc_id", "text"))
    model = train(rows)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    score = F.when(F.size("words") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return model.transform(with_features(rows.select("doc_id", "words"))) \
        .select("doc_id", score.alias("score")).withColumn("keep", F.col("score") >= 0.5)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether to keep it."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
