"""Parse raw correction-file lines into typed batch rows and quarantined rejects.

A correction file has a header line and then lines of four comma-separated fields
(``art_id, new_phone, new_address, new_birthdate``); a field holding a comma is double-quoted and a
doubled quote inside it stands for one. ``\\N`` marks NULL, an empty field means "leave alone".

Parsing is one narrow projection of built-in string functions, so it runs inside whole-stage
codegen with no Python worker, and every line is parsed where it is stored: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchwell.config import (
    NULL_MARKER,
    REJECT_FIELD_COUNT,
    REJECT_INVALID_DATE,
    REJECT_MISSING_ID,
    REJECT_TOO_LONG,
    RunConfig,
)
from patchwell.functions.dates import strict_date

# One field, preceded by its separating comma: runs of ordinary characters and quoted runs. A
# quoted run may hold commas; an unterminated quote runs to the end of the line. Possessive
# quantifiers keep matching linear on long lines.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

BATCH_FIELDS = ("art_id", "new_phone", "new_address", "new_birthdate")

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("art_id", T.StringType()),
    T.StructField("new_phone", T.StringType()),
    T.StructField("new_address", T.StringType()),
    T.StructField("new_birthdate", T.DateType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("art_id", T.StringType()),
    T.StructField("new_phone", T.StringType()),
    T.StructField("new_address", T.StringType()),
    T.StructField("new_birthdate", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])


def _unquote(field: Column) -> Column:
    """A field enclosed in double quotes loses them, and each doubled quote becomes one."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_line(line: Column) -> Column:
    """The fields of one line as an array, after removing one trailing carriage return."""
    stripped = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), stripped), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _null_marker(c: Column) -> Column:
    return F.when(c != F.lit(NULL_MARKER), c)


def parse_lines(lines: DataFrame, cfg: RunConfig = RunConfig(), key_cols=("file_id", "line_no")) -> DataFrame:
    """Split and check every data line (line 1 of each file is the header and is dropped).

    Returns the key columns, the four field texts as split (``\\N`` kept), the typed fields and
    ``reject_reason`` (NULL for an accepted line). Both the accepted rows and the rejects are
    projections of this one frame.
    """
    # Exploding an array of one keeps later filters above the split, so each line is split once.
    fields = F.explode(F.array(split_line(F.col("line"))))
    parsed = lines.filter(F.col("line_no") > 1).select(*key_cols, fields.alias("_fields"))
    f = [F.col("_fields")[i] for i in range(4)]
    n = F.size("_fields")
    bd_text = f[3]
    date_ok = (bd_text == "") | (bd_text == NULL_MARKER) | strict_date(bd_text).isNotNull()
    too_long = (
        (F.length(f[0]) > cfg.max_art_id_chars)
        | (F.length(f[1]) > cfg.max_phone_chars)
        | (F.length(f[2]) > cfg.max_address_chars)
    )
    reason = (
        F.when(n != 4, F.lit(REJECT_FIELD_COUNT))
        .when(f[0] == NULL_MARKER, F.lit(REJECT_MISSING_ID))
        .when(too_long, F.lit(REJECT_TOO_LONG))
        .when(~date_ok, F.lit(REJECT_INVALID_DATE))
    )
    four = n == 4
    return parsed.select(
        *key_cols,
        *[F.when(four, f[i]).alias(f"_raw_{name}") for i, name in enumerate(BATCH_FIELDS)],
        reason.alias("reject_reason"),
    )


def accepted_rows(parsed: DataFrame, key_cols=("file_id", "line_no")) -> DataFrame:
    """Typed batch rows of the accepted lines: ``\\N`` becomes NULL, other text is kept exactly."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        *key_cols,
        _null_marker(F.col("_raw_art_id")).alias("art_id"),
        _null_marker(F.col("_raw_new_phone")).alias("new_phone"),
        _null_marker(F.col("_raw_new_address")).alias("new_address"),
        strict_date(F.col("_raw_new_birthdate")).alias("new_birthdate"),
    )


def rejected_rows(parsed: DataFrame, key_cols=("file_id", "line_no")) -> DataFrame:
    """Refused lines with their split field text unchanged and the first failing reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        *key_cols,
        *[F.col(f"_raw_{name}").alias(name) for name in BATCH_FIELDS],
        "reject_reason",
    )


def load_upload_lines(lines: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Accepted batch rows of every file: one per data line passing all loader checks."""
    return accepted_rows(parse_lines(lines, cfg))


def quarantine_upload_rejects(lines: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every data line the loader refuses. Accepted plus rejected equals all lines but headers."""
    return rejected_rows(parse_lines(lines, cfg))
