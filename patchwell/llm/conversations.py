"""Chat formatting from event logs.

A log holds one row per event: ``conv_id, seq, turn, kind, role, text``. ``message`` starts a turn
with its text, ``delta`` appends to it, ``edit`` replaces its text, ``regenerate`` empties it and
drops all turns after it; their numbers may then be used again. Turns are folded from their events in order of
``seq`` and rendered one row each, so that a conversation of any length is spread over tasks.

A rendered turn is ``<s>role``, a line break, the text and ``</s>``. Inside roles and texts, control
strings of chat templates get a backslash after their first character, and one more if they have
some already; line breaks in roles are written as ``\\x0A`` after the same rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
CONTROL = r"(<|\[)(\\*)(/?s>|/?INST\]|/?<?/?SYS>>|\|[a-z_]+\|>)"
ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\]|/?<?/?SYS>>|\|[a-z_]+\|>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _escaped_role(role: Column) -> Column:
    return escaped(F.regexp_replace(F.regexp_replace(role, r"\\(\\*)x0A", r"\\\\$1x0A"), "\n", r"\\x0A"))


def _unescaped_role(role: Column) -> Column:
    line = F.regexp_replace(unescaped(role), r"(?<!\\)\\x0A", "\n")
    return F.regexp_replace(line, r"\\\\(\\*)x0A", r"\\$1x0A")


def fold_events(events: DataFrame) -> DataFrame:
    """The final turns of every conversation: ``conv_id, turn, role, text``.

    Null texts and roles count as empty. The last event that names a role decides it. Deltas of a
    turn without a message start from an empty text. Repeated events (same ``seq``) count once.
    """
    restarts = F.max(F.when(F.col("kind") == "regenerate", F.col("seq")))
    event = F.struct("seq", (F.col("kind") != "delta").alias("fresh"), "role",
                     F.when(F.col("kind") != "regenerate", F.col("text")).alias("text"))
    turns = events.groupBy("conv_id", "turn").agg(restarts.alias("restart"), F.collect_set(event).alias("events"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("dropped", F.max("restart").over(earlier)).withColumn("live", F.array_sort(
        F.filter("events", lambda e: F.col("dropped").isNull() | (e["seq"] > F.col("dropped"))))).where(F.size("live") > 0)
    turns = turns.withColumn("fresh", F.array_max(F.transform(F.filter("live", lambda e: e["fresh"]), lambda e: e["seq"])))
    said = F.filter("live", lambda e: F.col("fresh").isNull() | (e["seq"] >= F.col("fresh")))
    role = F.get(F.filter("live", lambda e: e["role"].isNotNull()), F.size(F.filter("live", lambda e: e["role"].isNotNull())) - 1)["role"]
    return turns.select("conv_id", "turn", F.coalesce(role, F.lit("")).alias("role"),
                        F.array_join(F.transform(said, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """Add ``formatted``, and the place of the part to train on (``loss_start``, ``loss_length``).

    Places count code points from 0. Only texts of the role ``trained`` are trained on, without marks.
    """
    head, text = F.concat(F.lit(OPEN), _escaped_role(F.col("role")), F.lit("\n")), escaped(F.col("text"))
    learn = F.col("role") == trained
    return turns.select(
        "conv_id", "turn", F.concat(head, text, F.lit(CLOSE)).alias("formatted"),
        F.when(learn, F.length(head)).alias("loss_start"), F.when(learn, F.length(text)).alias("loss_length"))


def read_back(rendered: DataFrame) -> DataFrame:
    """The ``role``, ``text`` and trained text (``loss``) that a rendered turn holds."""
    body = F.expr(f"substring(formatted, {len(OPEN) + 1}, length(formatted) - {len(OPEN) + len(CLOSE)})")
    role = F.substring_index(body, "\n", 1)
    return rendered.withColumns({
        "role": _unescaped_role(role),
        "text": unescaped(F.substring(body, F.length(role) + 2, F.length(body))),
        "loss": unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))})


def digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation, read back from its rendered turns.

    ``turns_sha256`` covers role, line break, text, line break of each turn, ``loss_sha256`` the
    trained texts. Turns stream through the hashes in order, so no conversation is held in memory.
    """
    columns = ["conv_id", "role", "text", "loss", "n"]
    rows = read_back(rendered).withColumn("n", F.length("formatted")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn").select(columns)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv, role, text, loss, n in zip(*(batch.column(c).to_pylist() for c in columns)):
                if now is None or now[0] != conv:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if loss is not None:
                    now[3] += len(loss)
                    now[4].update(loss.encode("utf-8", "surrogatepass"))
                now[5] += n
            yield packed(done)
            done = []
        yield packed([now] if now else [])

    def packed(done: list) -> pa.RecordBatch:
        rows = [[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in done]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return rows.mapInArrow(fold, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
