"""Approximate profiles with bounded error, computed with Spark's built-in sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import trim_spaces

QUARTILES = (0.25, 0.5, 0.75)


def approx_birth_year_quantiles(persons: DataFrame, quantiles=QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate birth-year quartiles per gender for living records.

    ``percentile_approx`` keeps a small summary per group (relative rank error 1/accuracy),
    merged across tasks, instead of sorting each group.
    """
    years = persons.filter((F.col("voided") == 0) & F.col("birthdate").isNotNull()).select(
        "gender", F.year("birthdate").alias("y"))
    agg = years.groupBy("gender").agg(
        F.percentile_approx("y", list(quantiles), accuracy).alias("_years"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return agg.select(
        "gender", F.inline(F.arrays_zip(qs.alias("q"), F.col("_years").alias("birth_year")))
    ).select("gender", F.col("q").cast("double"), F.col("birth_year").cast("int"))


def approx_distinct_phones_by_country(attributes: DataFrame, addresses: DataFrame,
                                      cfg: RunConfig = RunConfig(), rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active phone texts per country of the person's preferred address.

    A person with preferred addresses in several countries counts in each; persons without one
    count under NULL. HyperLogLog++ sketches merge across tasks, so a country's phones are never
    gathered in one place.
    """
    phones = attributes.filter(
        (F.col("person_attribute_type_id") == cfg.phone_attribute_type) & (F.col("voided") == 0)
    ).select("person_id", trim_spaces("value").alias("phone")).filter(
        F.col("phone").isNotNull() & (F.col("phone") != ""))
    countries = addresses.filter((F.col("voided") == 0) & (F.col("preferred") == 1)).select(
        "person_id", "country").distinct()
    located = phones.join(countries, "person_id", "left")
    return located.groupBy("country").agg(
        F.approx_count_distinct("phone", rsd).alias("distinct_phones"))
