"""Finding probable duplicate registrations: persons linked by shared contact data.

No operator here emits all pairs of a group. Persons sharing a value are linked through the
value itself (a bipartite person-value graph), and candidate pairs pair each person only with
the first person of each shared value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwell.config import RunConfig
from patchwell.functions.text import address_text, text_key, trim_spaces
from patchwell.operators.joins import fits, left_lookup, lookup_join
from patchwell.session import checkpoint_dir

# Street-type words and their abbreviations, as they are written in the address data.
STREET_ABBREVIATIONS = {
    "street": "st", "road": "rd", "avenue": "ave", "crescent": "cres", "close": "cl",
    "lane": "ln", "layout": "lyt", "drive": "dr", "way": "wy", "plot": "plt", "behind": "bhd",
    "market": "mkt",
}


def address_match_key(text: Column) -> Column:
    """Spelling-tolerant key of an address: lower case, Latin accents dropped, everything but letters
    and digits of any script collapsed to spaces, street words abbreviated."""
    t = F.lower(text)
    t = F.translate(t, "àáâãäåèéêëìíîïòóôõöùúûüñçýÿ", "aaaaaaeeeeiiiiooooouuuuncyy")
    t = F.regexp_replace(t, r"[^\p{L}\p{M}\p{N}]+", " ")
    for word, short in STREET_ABBREVIATIONS.items():
        t = F.regexp_replace(t, rf"\b{word}\b", short)
    return F.trim(F.regexp_replace(t, " +", " "))


def _contact_values(attributes: DataFrame, identifiers: DataFrame, cfg: RunConfig) -> DataFrame:
    """``(person_id, kind, value)``: active phone texts and treatment-number keys."""
    phones = attributes.filter(
        (F.col("person_attribute_type_id") == cfg.phone_attribute_type) & (F.col("voided") == 0)
    ).select("person_id", F.lit("phone").alias("kind"), trim_spaces("value").alias("value")).filter(
        F.col("value").isNotNull() & (F.col("value") != ""))
    ids = identifiers.filter(
        (F.col("identifier_type") == cfg.identifier_type) & (F.col("voided") == 0)
    ).select(F.col("patient_id").alias("person_id"), F.lit("treatment_number").alias("kind"),
             text_key("identifier").alias("value"))
    return phones.unionByName(ids)


def connected_components(edges: DataFrame, spark_checkpoint_every: int = 1) -> DataFrame:
    """Components of a bipartite graph ``(person_id, node)``: ``(person_id, group_id)`` where
    ``group_id`` is the smallest person id of the component.

    Minimum labels flow person -> node -> person each round, followed by a pointer jump
    (a person takes its label's label), so long chains collapse in few rounds. Labels are
    checkpointed every round to cut the lineage; the loop ends when no label changes.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    labels = edges.select("person_id").distinct().withColumn("group_id", F.col("person_id"))
    labels = labels.checkpoint()
    rounds = 0
    while True:
        rounds += 1
        node_min = edges.join(labels, "person_id").groupBy("node").agg(F.min("group_id").alias("_g"))
        spread = edges.join(node_min, "node").groupBy("person_id").agg(F.min("_g").alias("_g"))
        hop = spread.join(
            spread.select(F.col("person_id").alias("_g"), F.col("_g").alias("_gg")), "_g", "left"
        ).select("person_id", F.least("_g", F.coalesce("_gg", "_g")).alias("group_id"))
        new_labels = hop.checkpoint() if rounds % spark_checkpoint_every == 0 else hop
        changed = new_labels.join(labels.withColumnRenamed("group_id", "_old"), "person_id").filter(
            F.col("group_id") != F.col("_old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            return labels


def linked_person_groups(attributes: DataFrame, identifiers: DataFrame,
                         cfg: RunConfig = RunConfig()) -> DataFrame:
    """Persons transitively linked by a shared active phone or treatment number, in groups of
    two or more: ``(person_id, group_id, size)``."""
    values = _contact_values(attributes, identifiers, cfg).select(
        "person_id", F.concat_ws(":", "kind", "value").alias("node")).distinct()
    shared = values.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    edges = values.join(shared.select("node"), "node", "left_semi")
    groups = connected_components(edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "group_id").select("person_id", "group_id", "size")


def near_duplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Address texts that differ only by case, accents, punctuation, spacing, street-word
    abbreviation or one letter of a long word. One row per group of two or more distinct texts,
    under its least match key: how many texts, rows and persons share it, whether the variants stay within one person, and two example texts."""
    rows = addresses.select("person_id", address_text().alias("text")).filter(
        F.col("text").isNotNull() & (trim_spaces("text") != ""))
    keyed = rows.withColumn("_key", address_match_key(F.col("text"))).filter(F.col("_key") != "")
    checkpoint_dir(addresses.sparkSession)
    links = typing_error_links(keyed.select("_key").distinct()).checkpoint()
    groups = connected_components(links.select(F.col("_key").alias("person_id"), "node")).toDF("_key", "_group")
    keyed = left_lookup(keyed, groups, ["_key"], fits(groups, RunConfig().broadcast_max_rows)) \
        .withColumn("address_key", F.coalesce("_group", "_key"))
    return (
        keyed.groupBy("address_key")
        .agg(
            F.count_distinct("text").alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("person_id").alias("persons"),
            F.min("text").alias("example_a"),
            F.max("text").alias("example_b"),
        )
        .filter(F.col("variants") >= 2)
        .withColumn("scope", F.when(F.col("persons") == 1, F.lit("within person"))
                    .otherwise(F.lit("across persons")))
    )


#: Names of fewer letters are taken for different ones when a letter differs.
LEAST_NAME_LETTERS = 6


def typing_error_links(keys: DataFrame) -> DataFrame:
    """``(_key, node)``: address keys that share a node differ by one letter of one long word.

    Numbers and all other words must be equal, so keys meet without being compared in pairs. Only words that
    resemble another one of any address are looked at.
    """
    words = F.split("_key", " ")
    slots = keys.select("_key", words.alias("_words"), F.posexplode(words).alias("_slot", "_word")).filter(
        (F.length("_word") >= LEAST_NAME_LETTERS) & ~F.col("_word").rlike(r"\p{N}"))
    similar = similar_words(slots.select("_word").distinct()).checkpoint()
    slots = lookup_join(slots, similar, "_word", "inner", fits(similar, RunConfig().broadcast_max_rows))
    rest = F.array_join(F.transform("_words", lambda w, i: F.when(i == F.col("_slot"), "*").otherwise(w)), " ")
    links = slots.select("_key", F.concat_ws("|", rest, "place", "text").alias("node"), "_meets")
    shared = links.groupBy("node").agg(F.count(F.lit(1)).alias("_n"), F.bool_or("_meets").alias("_any")).filter("_n > 1 and _any")
    return links.join(shared, "node", "left_semi").select("_key", "node")


def similar_words(words: DataFrame) -> DataFrame:
    """``_word, place, text, _meets``: words that share a place and text differ by one letter, if one of them ``_meets``.

    Each word is indexed with every letter left out in turn. Words that are equal without their n-th letter
    differ in it only (``place`` is n); a word that equals a longer one without a letter lacks that letter
    (``place`` is NULL, and the shorter word meets the others). Words that resemble no other have no rows.
    """
    size = F.length("_word")
    cuts = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("at"), F.concat(F.substring("_word", F.lit(1), i - 1), F.substring("_word", i + 1, size)).alias("text")))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.col("_word").alias("text")))
    rows = words.select("_word", F.inline(F.concat(cuts, whole)))
    changed = rows.filter("at > 0").select("_word", F.col("at").cast("string").alias("place"), "text", F.lit(True).alias("_meets"))
    missing = rows.groupBy("_word", F.lit(None).cast("string").alias("place"), "text").agg(F.bool_or(F.col("at") == 0).alias("_meets"))
    found = changed.unionByName(missing)
    shared = found.groupBy("place", "text").agg(F.count(F.lit(1)).alias("_n"), F.bool_or("_meets").alias("_any")) \
        .filter("_n > 1 and _any").select(F.col("place").alias("_place"), F.col("text").alias("_text"))
    return found.join(shared, (F.col("text") == F.col("_text")) & F.col("place").eqNullSafe(F.col("_place")), "left_semi")


# Weights of the evidence that two persons are one patient.
DUPLICATE_WEIGHTS = {"treatment_number": 0.4, "phone": 0.3, "address": 0.2, "birthdate": 0.1}


def possible_duplicate_persons(persons: DataFrame, attributes: DataFrame, addresses: DataFrame,
                               identifiers: DataFrame, cfg: RunConfig = RunConfig(),
                               min_score: float = 0.3) -> DataFrame:
    """Scored candidate pairs of persons that may be one patient.

    Blocking values are active phones, treatment-number keys and active preferred address keys.
    Within each value, and within each value and birthdate, the persons are paired with the first
    one only, so n holders yield at most 2(n - 1) pairs, not n(n - 1)/2. Each pair's evidence is
    every kind of value that both persons hold plus an equal birthdate; the score is the sum of
    their weights.
    """
    addr = addresses.filter((F.col("voided") == 0) & (F.col("preferred") == 1)).select(
        "person_id", F.lit("address").alias("kind"),
        address_match_key(address_text()).alias("value")).filter(F.col("value") != "")
    values = _contact_values(attributes, identifiers, cfg).unionByName(addr).distinct()
    born = persons.select("person_id", "birthdate")
    # A value together with a birthdate lets two later holders of a shared value meet as well.
    with_birth = values.join(born, "person_id").filter(F.col("birthdate").isNotNull()).select(
        "person_id", F.concat("kind", F.lit("+birthdate")).alias("kind"),
        F.concat_ws("|", "birthdate", "value").alias("value"))
    keys = values.unionByName(with_birth)
    anchors = keys.groupBy("kind", "value").agg(
        F.min("person_id").alias("anchor_id"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    pairs = keys.join(anchors, ["kind", "value"]).filter(F.col("person_id") != F.col("anchor_id")) \
        .select("anchor_id", "person_id").distinct()
    shared = pairs.join(values, "person_id").join(
        values.withColumnRenamed("person_id", "anchor_id"), ["anchor_id", "kind", "value"])
    evidence = shared.groupBy("anchor_id", "person_id").agg(
        *[F.max((F.col("kind") == k).cast("int")).alias(k) for k in ("treatment_number", "phone", "address")])
    scored = (
        evidence.join(born, "person_id", "left")
        .join(born.select(F.col("person_id").alias("anchor_id"), F.col("birthdate").alias("_anchor_bd")),
              "anchor_id", "left")
        .withColumn("birthdate", F.coalesce((F.col("birthdate") == F.col("_anchor_bd")).cast("int"), F.lit(0)))
    )
    score = sum(F.col(k) * F.lit(w) for k, w in DUPLICATE_WEIGHTS.items())
    return scored.select(
        F.col("anchor_id").alias("person_id"),
        F.col("person_id").alias("candidate_person_id"),
        F.round(score, 3).alias("score"),
        (F.col("treatment_number") == 1).alias("same_treatment_number"),
        (F.col("phone") == 1).alias("same_phone"),
        (F.col("address") == 1).alias("same_address"),
        (F.col("birthdate") == 1).alias("same_birthdate"),
    ).filter(F.col("score") >= min_score)
