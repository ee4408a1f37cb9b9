"""Single-patient corrections entered in a form, turned into one batch.

Each request carries its own id; copies of a request (sent twice) are one request. Omitted fields
(NULL) are left alone. The birthdate text is checked like a file's: NULL or empty means none,
otherwise it must be ``yyyy-M-d`` naming a real day, else the request is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import REJECT_INVALID_DATE
from patchwell.functions.dates import strict_date


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id. Copies are identical, so any one may stand for the request."""
    return requests.dropDuplicates(["request_id"])


def parse_form_entries(requests: DataFrame) -> DataFrame:
    """Batch columns plus ``birthdate_text`` as given and ``reject_reason``; ``line_no`` is the
    request id (arrival order)."""
    text = F.col("new_birthdate")
    none_given = text.isNull() | (text == "")
    parsed_date = strict_date(text)
    return requests.select(
        "*",
        F.when(none_given, F.lit(None).cast("date")).otherwise(parsed_date).alias("_birthdate"),
        F.when(~none_given & parsed_date.isNull(), F.lit(REJECT_INVALID_DATE)).alias("reject_reason"),
    ).select(
        F.lit(0).cast("long").alias("file_id"),
        F.col("request_id").alias("line_no"),
        "request_id",
        "art_id",
        "new_phone",
        "new_address",
        F.col("_birthdate").alias("new_birthdate"),
        F.col("new_birthdate").alias("birthdate_text"),
        "entered_at",
        "received_at",
        "location_id",
        "reject_reason",
    )
