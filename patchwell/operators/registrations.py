"""Recognising people registered at outreach visits: who has a record, and who was registered before.

People are compared by phone, address, birthdate and treatment number. Two people are only looked at
together if one of these is equal and another at least similar, so a phone that a clinic gives for
everybody brings nobody together. How much each agreement is worth is learnt from the data by
expectation-maximisation: an equal value counts by how rare it is, a different one by how often the
data of one person differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.operators.joins import fits, left_lookup, lookup_join
from patchwell.operators.linkage import address_match_key, connected_components
from patchwell.session import checkpoint_dir
from patchwell.sources.tables import Masters

TRAITS = ("phone", "address", "birthdate", "number")
#: How a trait of two people compares. ``YEAR``: one birthdate is January 1 of the other's year.
MISSING, DIFFERENT, SIMILAR, EQUAL, YEAR = range(5)
#: Values similar to a given one are together this many times as frequent as it is.
SIMILAR_VALUES = 5.0
#: People, on average, who hold an unheld value by chance; treatment numbers are issued once.
CHANCE_HOLDERS = {"phone": 0.5, "address": 0.5, "birthdate": 0.5, "number": 0.02}
#: Share of people born in one given year.
YEAR_SHARE = 1 / 80
#: First guess, and weight in rows, of how the traits of one person compare: different, similar, equal, year.
FIRST_GUESS = {"phone": (0.25, 0.05, 0.7, 0.0), "address": (0.2, 0.2, 0.6, 0.0),
               "birthdate": (0.1, 0.1, 0.7, 0.1), "number": (0.05, 0.05, 0.9, 0.0)}
GUESS_ROWS = 20.0
#: A registration is linked if that is at least this likely to be right.
LEAST_PROBABILITY = 0.5
#: Identifier type under which a registration's provisional id is kept with the person's record.
REGISTRATION_IDENTIFIER = 99


def phone_digits(phone: Column) -> Column:
    """The last ten digits of a phone, with a letter O read as zero; NULL if there are fewer than seven."""
    digits = F.regexp_replace(F.translate(phone, "oO", "00"), "[^0-9]", "")
    return F.when(F.length(digits) >= 7, F.substring(digits, -10, 10))


def place_key(address: Column) -> Column:
    """House number and street name of an address, else all its letters; NULL if it has none."""
    key, pattern = address_match_key(address), r"(?:^| )(\p{N}+) ([^\p{N} ][^ ]+)"
    found = F.concat_ws(" ", F.regexp_extract(key, pattern, 1), F.regexp_extract(key, pattern, 2))
    return F.when(found != " ", found).when(key != "", F.concat(F.lit(" "), F.replace(key, F.lit(" "), F.lit(""))))


def number_key(number: Column) -> Column:
    """Letters and digits of a treatment number; NULL if there are none."""
    key = F.lower(F.regexp_replace(number, r"[^\p{L}\p{N}]", ""))
    return F.when(key != "", key)


def birth_key(birthdate: Column) -> Column:
    """A birthdate as text; NULL for the placeholder of an unknown one."""
    return F.when(birthdate > F.lit("1900-01-01").cast("date"), F.date_format(birthdate, "yyyy-MM-dd"))


def _gather(traits: DataFrame) -> DataFrame:
    """``id`` and an array of values per trait, from rows ``id, trait, value``; ids without any value are left out.

    These are dropped last, as a filter on the values would work out every value again.
    """
    people = traits.groupBy("id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("trait") == t, F.col("value")))).alias(t) for t in TRAITS])
    return people.where(F.size(F.concat(*TRAITS)) > 0)


def record_traits(masters: Masters, cfg: RunConfig = RunConfig()) -> DataFrame:
    """What is known of every person with a record: active phones and addresses, birthdate, treatment numbers."""
    phones = masters.attributes.where((F.col("person_attribute_type_id") == cfg.phone_attribute_type) & (F.col("voided") == 0))
    places = masters.addresses.where("voided = 0").select("person_id", F.explode(F.array("address1", "address2")).alias("text"))
    alive = masters.persons.where("voided = 0").select("person_id", "birthdate")
    numbers = masters.identifiers.where(F.col("identifier_type") == cfg.identifier_type)
    rows = phones.select("person_id", F.lit("phone").alias("trait"), phone_digits(F.col("value")).alias("value")) \
        .union(places.select("person_id", F.lit("address"), place_key(F.col("text")))) \
        .union(numbers.select("patient_id", F.lit("number"), number_key(F.col("identifier")))) \
        .join(alive.select("person_id"), "person_id", "left_semi") \
        .union(alive.select("person_id", F.lit("birthdate"), birth_key(F.col("birthdate"))))
    return _gather(rows.withColumnRenamed("person_id", "id"))


def registration_traits(registrations: DataFrame) -> DataFrame:
    """What each registration says of its person; registrations that say nothing are left out."""
    rows = registrations.select(F.col("person_id").alias("id"), F.explode(F.array(
        F.struct(F.lit("phone").alias("trait"), phone_digits(F.col("phone")).alias("value")),
        F.struct(F.lit("number").alias("trait"), number_key(F.col("art_id")).alias("value")),
        F.struct(F.lit("birthdate").alias("trait"), birth_key(F.col("birthdate")).alias("value")))).alias("t")).select("id", "t.*")
    places = registrations.select("person_id", F.explode("addresses").alias("text")) \
        .select("person_id", F.lit("address"), place_key(F.col("text")))
    return _gather(rows.union(places))


def _each(left: Column, right: Column) -> Column:
    """Every value of ``left`` with every value of ``right``: a person's own few values."""
    return F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))


def _swapped(day: Column) -> Column:
    return F.concat(F.substring(day, 1, 5), F.substring(day, 9, 2), F.lit("-"), F.substring(day, 6, 2))


def _years_on(day: Column, years: int) -> Column:
    return F.concat((F.substring(day, 1, 4).cast("int") + years).cast("string"), F.substring(day, 5, 6))


def _new_year(day: Column) -> Column:
    return F.concat(F.substring(day, 1, 4), F.lit("-01-01"))


def meeting_keys(people: DataFrame, seeks: bool) -> DataFrame:
    """``id, key``: people who share a key have one equal and one similar trait.

    Similar places and phones share a part that one slip leaves as it is. Of birthdates, the side that
    ``seeks`` names all that may be meant.
    """
    places = F.flatten(F.transform("address", lambda a: F.array(
        F.concat(F.substring_index(a, " ", 1), F.lit("<"), F.substring(F.substring_index(a, " ", -1), 1, 2)),
        F.concat(F.substring_index(a, " ", 1), F.lit(">"), F.substring(a, -2, 2)),
        F.concat(F.substring_index(a, " ", 1), F.lit("="), F.array_join(F.array_sort(F.split(F.substring_index(a, " ", -1), "")), "")),
        F.concat(F.lit("street "), F.substring_index(a, " ", -1)))))
    phones = F.flatten(F.transform("phone", lambda p: F.array(
        F.concat(F.lit("<"), F.substring(p, 1, 5)), F.concat(F.lit(">"), F.substring(p, -5, 5)))))
    if seeks:
        days = F.flatten(F.transform("birthdate", lambda d: F.array(d, _swapped(d), _years_on(d, 1), _years_on(d, -1), _new_year(d))))
        years = F.transform(F.filter("birthdate", lambda d: d == _new_year(d)), lambda d: F.substring(d, 1, 4))
    else:
        days, years = F.col("birthdate"), F.transform("birthdate", lambda d: F.substring(d, 1, 4))
    keys = F.concat(_each(F.col("phone"), F.concat(places, days)), _each(F.col("birthdate"), F.concat(places, phones)),
                    _each(F.col("address"), F.concat(days, years, phones)))
    return people.select("id", F.explode(F.array_distinct(keys)).alias("key"))


def _numbers(people: DataFrame) -> DataFrame:
    return people.select("id", F.explode("number").alias("key"))


def candidates(registered: DataFrame, recorded: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """``id, other, recorded``: registrations beside the records, and earlier registrations, that may be the same person.

    Registrations with one treatment number are paired with the first of them only.
    """
    keys = meeting_keys(registered, seeks=True)
    small = fits(keys, cfg.broadcast_max_rows)
    others = meeting_keys(recorded, seeks=False).withColumnRenamed("id", "other")
    numbers, known = _numbers(registered), _numbers(recorded).withColumnRenamed("id", "other")
    with_records = lookup_join(others, keys, "key", "inner", small).select("id", "other") \
        .union(numbers.join(known, "key").select("id", "other")).distinct()
    earlier = meeting_keys(registered, seeks=False).withColumnRenamed("id", "other")
    first = numbers.groupBy("key").agg(F.min("id").alias("other"))
    among = keys.join(earlier, "key").select("id", "other").union(numbers.join(first, "key").select("id", "other")) \
        .where("id != other").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    return with_records.withColumn("recorded", F.lit(True)).union(among.withColumn("recorded", F.lit(False)))


def _alike(trait: str, a: Column, b: Column) -> Column:
    """Whether two values differ by one slip; for places also by two letters that changed places."""
    if trait == "birthdate":
        return (a == _swapped(b)) | (a == _years_on(b, 1)) | (a == _years_on(b, -1))
    near = F.levenshtein(a, b) <= 1
    if trait == "address":
        near = near | ((F.levenshtein(a, b) == 2) & (F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, ""))))
    return near


def _level(trait: str) -> Column:
    """How the values of ``trait`` and ``other_trait`` compare."""
    a, b = F.col(trait), F.col(f"other_{trait}")
    near = F.exists(a, lambda x: F.exists(b, lambda y: _alike(trait, x, y)))
    level = F.when((F.size(a) == 0) | (F.size(b) == 0), MISSING).when(F.arrays_overlap(a, b), EQUAL).when(near, SIMILAR)
    if trait == "birthdate":
        level = level.when(F.exists(a, lambda x: F.exists(b, lambda y: (_new_year(x) == _new_year(y)) & (
            (x == _new_year(x)) | (y == _new_year(y))))), YEAR)
    return level.otherwise(DIFFERENT)


def _fewest_holders(trait: str, values: Column, compared: int) -> Column:
    """How many people hold the rarest of a registration's values, without the ``compared`` ones who surely do.

    A part of a person is added, as a value that nobody else holds may still be met by chance.
    """
    held = F.transform(values, lambda v: F.element_at("holders", F.concat(F.lit(f"{trait} "), v)))
    return F.greatest(F.array_min(held) - compared, F.lit(0)) + CHANCE_HOLDERS[trait]


def _named(trait: str) -> Column:
    return F.transform(trait, lambda v: F.struct(F.lit(trait).alias("trait"), v.alias("value")))


def compare(pairs: DataFrame, registered: DataFrame, recorded: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Add to each pair how every trait compares, and ``bits``: how rare such agreement is among strangers."""
    people = recorded.unionByName(registered)
    values = people.select("id", F.explode(F.concat(*map(_named, TRAITS))).alias("v")).select("id", "v.*")
    total = float(max(people.count(), 1))
    holders = values.groupBy("trait", "value").agg(F.count("*").alias("holders"))
    own = values.join(registered.select("id"), "id", "left_semi")
    rare = left_lookup(own, holders, ["trait", "value"], fits(holders, cfg.broadcast_max_rows)).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "trait", "value"), "holders"))).alias("holders"))
    left = registered.join(rare, "id", "left")
    right = people.select(F.col("id").alias("other"), *[F.col(t).alias(f"other_{t}") for t in TRAITS])
    rows = pairs.join(left, "id").join(right, "other")
    levels, bits = {t: _level(t) for t in TRAITS}, F.lit(0.0)
    for t in TRAITS:
        equal = _fewest_holders(t, F.array_intersect(t, f"other_{t}"), 2) / total
        similar = F.least(F.lit(1.0), SIMILAR_VALUES * _fewest_holders(t, F.col(t), 1) / total)
        bits = bits - F.when(levels[t] == EQUAL, F.log2(equal)).when(levels[t] == SIMILAR, F.log2(similar)) \
            .when(levels[t] == YEAR, F.log2(F.lit(YEAR_SHARE))).otherwise(0.0)
    return rows.select("id", "other", "recorded", bits.alias("bits"), *[c.alias(t) for t, c in levels.items()])


@dataclass(frozen=True)
class Weights:
    """Bits that each comparison of a trait adds, and those that a pair starts with (registered, recorded)."""

    traits: np.ndarray
    start: tuple[float, float]

    def odds(self) -> Column:
        """How many times likelier a compared pair is one person than two."""
        bits = F.col("bits") + F.when(F.col("recorded"), self.start[1]).otherwise(self.start[0])
        for weights, t in zip(self.traits.tolist(), TRAITS):
            bits = bits + F.get(F.array(*map(F.lit, weights)), F.col(t))
        return F.pow(F.lit(2.0), F.least(bits, F.lit(60.0)))


def learn_weights(compared: DataFrame, registered: int, recorded: int, rounds: int = 40) -> Weights:
    """Expectation-maximisation over all compared pairs.

    How likely each pair is one person follows from the weights, and the weights from how the traits of
    such pairs compare. Only counts of equal comparisons reach this process: a few thousand rows at any size.
    """
    rows = compared.groupBy("recorded", *TRAITS, F.round("bits").alias("bits")).count().orderBy("recorded", *TRAITS, "bits").collect()
    levels = np.array([[r[t] for t in TRAITS] for r in rows], dtype=int).reshape(-1, len(TRAITS))
    scope, bits, counts = (np.array([r[c] for r in rows], dtype=float) for c in ("recorded", "bits", "count"))
    scope = scope.astype(int)
    guess = np.array([FIRST_GUESS[t] for t in TRAITS])
    strangers = np.array([registered * max(registered - 1, 1) / 2, registered * recorded], dtype=float).clip(1)
    share, same = guess, np.array([0.3, 0.5]) * registered
    for _ in range(rounds):
        weights = np.column_stack([np.zeros(len(TRAITS)), np.log2(share + 1e-4)])
        start = np.log2((same + 1) / strangers)
        total = bits + start[scope] + weights[np.arange(len(TRAITS)), levels].sum(axis=1)
        likely = counts / (1 + 2.0 ** -np.clip(total, -60, 60))
        same = np.bincount(scope, likely, 2)
        seen = np.array([np.bincount(levels[:, i], likely, 5)[1:] for i in range(len(TRAITS))]) + GUESS_ROWS * guess
        share = seen / seen.sum(axis=1, keepdims=True)
    return Weights(weights, (float(start[0]), float(start[1])))


def _same_words(registered: DataFrame) -> DataFrame:
    """``id, first``: the first registration that says just the same, if address and birthdate are known."""
    full = (F.size("address") > 0) & (F.size("birthdate") > 0)
    said = F.when(full, F.to_json(F.struct(*TRAITS))).otherwise(F.col("id").cast("string"))
    rows = registered.select("id", F.sha2(said, 256).alias("_said"))
    firsts = rows.groupBy("_said").agg(F.min("id").alias("first"))
    return rows.join(firsts, "_said").select("id", "first")


def recognise(registrations: DataFrame, masters: Masters, cfg: RunConfig = RunConfig()) -> DataFrame:
    """``person_id, record_id, first_id, probability`` for each registration.

    ``record_id`` is the person's record, NULL without one; ``first_id`` the lowest id among the person's
    registrations; ``probability`` how likely the record is right. A registration that only resembles
    another one with a record gets that record too. Registrations whose provisional id is kept with a
    record belong to it. Registrations that say nothing stay by themselves.
    """
    checkpoint_dir(registrations.sparkSession)
    settled = masters.identifiers.where((F.col("identifier_type") == REGISTRATION_IDENTIFIER) & (F.col("voided") == 0)) \
        .groupBy(F.col("identifier").cast("long").alias("id")).agg(F.min("patient_id").alias("record_id"))
    ids = registrations.select(F.col("person_id").alias("id"))
    settled = settled.join(ids, "id", "left_semi").withColumn("probability", F.lit(1.0))
    said = registration_traits(registrations).join(settled, "id", "left_anti").checkpoint()
    firsts = _same_words(said).checkpoint()
    registered = said.join(firsts.where("id = first").select("id"), "id", "left_semi").checkpoint()
    recorded = record_traits(masters, cfg).checkpoint()
    compared = compare(candidates(registered, recorded, cfg), registered, recorded, cfg).checkpoint()
    odds = learn_weights(compared, registered.count(), recorded.count()).odds()
    judged = compared.select("id", "other", "recorded", odds.alias("odds"))

    # A registration has one record at most, so its candidates share what is likely.
    own = judged.where("recorded").groupBy("id").agg(
        F.sum("odds").alias("_all"), F.max(F.struct("odds", (-F.col("other")).alias("other"))).alias("_best")) \
        .where(F.col("_all") / (1 + F.col("_all")) >= LEAST_PROBABILITY) \
        .select("id", (-F.col("_best.other")).alias("record_id"), (F.col("_best.odds") / (1 + F.col("_all"))).alias("probability"))
    links = judged.where(~F.col("recorded") & (F.col("odds") / (1 + F.col("odds")) >= LEAST_PROBABILITY))
    edges = links.select(F.explode(F.array("id", "other")).alias("person_id"), F.col("id").alias("node")).checkpoint()
    groups = connected_components(edges).withColumnRenamed("person_id", "id")
    people = registered.select("id").join(groups, "id", "left").join(own, "id", "left") \
        .withColumn("group_id", F.coalesce("group_id", "id")).checkpoint()
    shared = people.where("record_id IS NOT NULL").groupBy("group_id").agg(
        F.max(F.struct("probability", (-F.col("record_id")).alias("record"))).alias("_shared"))
    people = people.join(shared, "group_id", "left").select(
        F.col("id").alias("first"), "group_id", F.coalesce("record_id", -F.col("_shared.record")).alias("record_id"),
        F.coalesce("probability", F.col("_shared.probability")).alias("probability"))
    found = firsts.join(people, "first").select("id", "group_id", "record_id", "probability") \
        .unionByName(settled.withColumn("group_id", F.col("id")))
    human = F.when(F.col("record_id").isNotNull(), F.struct(F.lit(True).alias("recorded"), F.col("record_id").alias("key"))) \
        .otherwise(F.struct(F.lit(False).alias("recorded"), F.coalesce("group_id", "id").alias("key")))
    found = ids.join(found, "id", "left").withColumn("human", human).checkpoint()
    lowest = found.groupBy("human").agg(F.min("id").alias("first_id"))
    return left_lookup(found, lowest, ["human"], fits(lowest, cfg.broadcast_max_rows)).select(
        F.col("id").alias("person_id"), "record_id", "first_id", "probability")
