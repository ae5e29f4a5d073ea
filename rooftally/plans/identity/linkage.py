"""Probabilistic record linkage of listings, contracts and sales (Fellegi and Sunter, 1969).

Record pairs are compared field by field. The agreement weight grows with the rarity of the shared
value, and the disagreement penalty with how rarely the field differs between true matches. The
latter is estimated without labels, by expectation maximisation over agreement pattern counts.
Floor size, lot size and year built are correlated within a housing tract, so these attributes are
weighted by their joint frequency.

Records with identical comparison fields are first deduplicated into profiles. All profile pairs
that share a blocking key are then scored, so one intact key is enough to generate a candidate.
Blocking shuffles only numeric profile ids, and frequencies are looked up only for agreeing values.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.addresses import bare_parcel
from rooftally.functions.geo import has_valid_coordinates
from rooftally.functions.measures import positive_or_null
from rooftally.functions.text import repair_code
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import (
    lookup_join,
    repartition_for_sort,
    union_with_source,
)
from rooftally.operators.pairs import pairs_within_blocks
from rooftally.plans.identity.postal import MISSING_HOUSE_NUMBER, standardize
from rooftally.schemas import SNAPSHOT_TABLES
from rooftally.scratch import Scratch

IDENTIFIERS = ["property_id", "parcel", "address", "position"]
ATTRIBUTES = ["floor_size", "lot_size", "built_in"]
FIELDS = [*IDENTIFIERS, *ATTRIBUTES]

BLOCKING_KEYS = [
    ["property_id"],
    ["address"],
    ["zip", "parcel"],
    ["door", "parcel"],
    ["door", "position"],
    ["position", "lot_size"],
    ["zip", "door", "lot_size"],
    ["zip", "door", "floor_size"],
    ["zip", "floor_size", "lot_size", "built_in"],
]

# Keys for frequency counts: each identifier, then each attribute combination, largest first.
_FREQUENCY_KEYS = [
    *[(field,) for field in IDENTIFIERS],
    *[
        subset
        for size in (3, 2, 1)
        for subset in itertools.combinations(ATTRIBUTES, size)
    ],
]
_OUTPUT_COLUMNS = ["table_name", "row_id", "sold_date", "property_id", "street_address"]
_SOURCE_COLUMNS = [
    "property_id",
    "parcel_number",
    "street_address",
    "zip",
    "geo_lat",
    "geo_long",
    *ATTRIBUTES,
]
_PROFILE_COLUMNS = [
    *["property_id", "zip", "house_number", "unit", "door", "road"],
    *["parcel", "address", "position", *ATTRIBUTES],
]
_MAX_STREET_EDITS = 2

# Smoothing count for a value with no other observed occurrences.
_UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class MatchModel:
    """Model weights in bits: the prior, and per-field agreement and disagreement weights."""

    prior: float
    agreeing: np.ndarray
    differing: np.ndarray

    def weight(self) -> Column:
        """Return the log2 odds that a pair is a match; null comparisons contribute zero."""
        field_weights = [
            F.when(F.col(field), agree_weight)
            .when(~F.col(field), disagree_weight)
            .otherwise(0.0)
            for field, agree_weight, disagree_weight in zip(
                FIELDS, self.agreeing, self.differing
            )
        ]
        return self.prior + F.col("rarity") + sum(field_weights)


def link_records(
    facts: Mapping[str, DataFrame], min_probability: float = 0.5
) -> DataFrame:
    """Return links between records that probably refer to the same property.

    A record is one version of a listing, a contract or a sale. It is identified by ``table_name``
    plus ``row_id`` or ``sold_date``, in columns suffixed ``_a`` and ``_b``. Each profile has one
    representative record that links to other profiles; its duplicates link to that representative.
    """
    with Scratch(facts["solds"].sparkSession) as scratch:
        records = scratch.store(_normalize_records(facts))
        profiles = scratch.store(_build_profiles(records))
        comparisons = scratch.store(
            _compare_pairs(_generate_candidate_pairs(profiles, scratch))
        )
        comparisons = scratch.store(_with_rarity(comparisons, profiles))

        agreeing_fields = F.concat_ws(
            ",", *[F.when(F.col(field), field) for field in FIELDS]
        )
        matches = (
            comparisons.withColumn(
                "match_weight", _fit_match_model(comparisons, profiles.count()).weight()
            )
            .withColumn("match_probability", 1 / (1 + F.pow(2, -F.col("match_weight"))))
            .filter(F.col("match_probability") >= min_probability)
        )
        members = (
            _with_address(records)
            .select(_profile_digest(), "record")
            .toDF("copies_of", "record_b")
        )
        duplicate_links = (
            matches.drop("record_b")
            .join(members, "copies_of")
            .filter("record_a != record_b")
        )
        links = duplicate_links.unionByName(matches.filter("copies_of IS NULL")).select(
            *[
                F.col(f"record_{side}.{c}").alias(f"{c}_{side}")
                for side in "ab"
                for c in _OUTPUT_COLUMNS
            ],
            agreeing_fields.alias("agreeing_fields"),
            "match_weight",
            "match_probability",
        )
        return scratch.keep(links)


def _normalize_records(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct records with normalized comparison fields; placeholders become null."""
    sources = {
        name: facts[name].select(F.col(spec.row_id).alias("row_id"), *_SOURCE_COLUMNS)
        for name, spec in SNAPSHOT_TABLES.items()
    }
    sources["solds"] = facts["solds"].select("sold_date", *_SOURCE_COLUMNS)

    road = F.concat_ws(" ", "direction", "street", "suffix", "post_direction")
    position = F.xxhash64(F.round("geo_lat", 5), F.round("geo_long", 5))
    return standardize(union_with_source(sources).distinct()).select(
        F.struct(*_OUTPUT_COLUMNS).alias("record"),
        *["property_id", "house_number", "unit"],
        repair_code("zip").alias("zip"),
        road.alias("road"),
        bare_parcel("parcel_number").alias("parcel"),
        F.when(has_valid_coordinates(), position).alias("position"),
        positive_or_null("floor_size").alias("floor_size"),
        positive_or_null("lot_size").alias("lot_size"),
        F.when(F.col("built_in").between(1, 9998), F.col("built_in")).alias("built_in"),
    )


def _build_profiles(records: DataFrame) -> DataFrame:
    """Deduplicate into profiles with an id (``number``), representative ``record`` and record count."""
    profiles = records.groupBy(records.drop("record").columns).agg(
        F.min("record").alias("record"), F.count("*").alias("records")
    )
    return profiles.withColumn("number", F.monotonically_increasing_id())


def _with_address(df: DataFrame, suffix: str = "") -> DataFrame:
    """Add ``door`` and ``address``, which are cheaper to recompute than to store or shuffle."""
    house, unit, door = (f"{name}{suffix}" for name in ("house_number", "unit", "door"))
    df = df.withColumn(
        door,
        F.when(F.col(house) != MISSING_HOUSE_NUMBER, F.concat_ws(" # ", house, unit)),
    )
    return df.withColumn(
        f"address{suffix}", _hash_if_complete(["zip", "door", "road"], suffix)
    )


def _profile_digest(suffix: str = "") -> Column:
    fields = F.struct(
        *[F.col(f"{name}{suffix}").alias(name) for name in _PROFILE_COLUMNS]
    )
    return F.unhex(F.md5(F.to_json(fields)))


def _hash_if_complete(columns: Sequence[str], suffix: str = "") -> Column:
    values = [F.col(f"{column}{suffix}") for column in columns]
    is_complete = ~F.greatest(F.lit(False), *[value.isNull() for value in values])
    return F.when(is_complete, F.xxhash64(F.lit(" ".join(columns)), *values))


def _generate_candidate_pairs(profiles: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair profiles that share a blocking key, including self-pairs for multi-record profiles."""

    def alias_columns(side: str) -> list[Column]:
        return [F.col(column).alias(f"{column}_{side}") for column in profiles.columns]

    blocks = F.array(*map(_hash_if_complete, BLOCKING_KEYS))
    with_address = _with_address(profiles)
    members = where_not_null(
        with_address.select("number", F.explode(blocks).alias("block")), "block"
    )
    pairs = scratch.store(
        pairs_within_blocks(members, "number", "block", with_itself=False)
    )
    pairs = pairs.toDF("number_a", "number_b")
    count = profiles.count()
    by_id = repartition_for_sort(profiles, count, "number")
    for side in "ab":
        key = f"number_{side}"
        pairs = repartition_for_sort(pairs, count, key).join(
            by_id.select(alias_columns(side)).hint("merge"), key
        )
    multi_record = with_address.filter(
        (F.col("records") > 1) & F.array_max(blocks).isNotNull()
    )
    pairs = pairs.unionByName(
        multi_record.select(*alias_columns("a"), *alias_columns("b"))
    )
    return _with_address(_with_address(pairs, "_a"), "_b")


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return per-field agreement flags (null if unknown) and the agreeing values for each ``pair``.

    Self-pairs carry their profile digest in ``copies_of``.
    """

    def agrees(column: str) -> Column:
        return F.col(f"{column}_a") == F.col(f"{column}_b")

    # Digits must match exactly: "14th St" is not a typo for "15th St".
    digits_a, digits_b = (
        F.regexp_replace(f"road_{side}", "[^0-9]+", "") for side in "ab"
    )
    is_typo = (F.levenshtein("road_a", "road_b", _MAX_STREET_EDITS) >= 0) & (
        digits_a == digits_b
    )
    similar_road = agrees("road") | is_typo
    same_address = (
        agrees("door") & similar_road & F.coalesce(agrees("zip"), F.lit(True))
    )
    agreement = {field: agrees(field) for field in FIELDS}
    agreement["address"] = F.when(agrees("door").isNotNull(), same_address)
    # Units in one building share coordinates, lot size and year built, so these don't imply a match.
    different_unit = agrees("house_number") & similar_road & ~agrees("unit")
    has_id_match = F.coalesce(agrees("property_id") | agrees("parcel"), F.lit(False))
    # Order each pair so that a profile with a property id comes first.
    rank_a, rank_b = (
        F.struct(
            F.isnull(f"property_id_{side}").alias("last"),
            _profile_digest(f"_{side}").alias("hash"),
        )
        for side in "ab"
    )
    return (
        pairs.filter(has_id_match | ~F.coalesce(different_unit, F.lit(False)))
        .withColumns(agreement | {"in_order": agrees("number") | (rank_a <= rank_b)})
        .select(
            F.monotonically_increasing_id().alias("pair"),
            F.when(agrees("number"), _profile_digest("_a")).alias("copies_of"),
            F.expr("if(in_order, record_a, record_b)").alias("record_a"),
            F.expr("if(in_order, record_b, record_a)").alias("record_b"),
            *FIELDS,
            *[
                F.when(F.col(field), F.col(f"{field}_a")).alias(f"{field}_a")
                for field in FIELDS
            ],
            F.when(F.col("address"), F.nullif("address_b", "address_a")).alias(
                "address_b"
            ),
        )
    )


def _count_value_frequencies(profiles: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return each repeated ``value``'s frequency (``holders``) and totals in ``_FREQUENCY_KEYS`` order.

    Attributes are counted per record. Identifiers are counted per profile, so that a property with
    many records does not inflate the frequency of its own identifiers.
    """
    values = F.posexplode(F.array(*map(_hash_if_complete, _FREQUENCY_KEYS))).alias(
        "kind", "value"
    )
    occurrences = where_not_null(
        _with_address(profiles).select("records", values), "value"
    )
    frequency = F.sum(
        F.when(F.col("kind") < len(IDENTIFIERS), 1).otherwise(F.col("records"))
    )
    totals = dict(occurrences.groupBy("kind").agg(frequency).collect())
    frequencies = (
        occurrences.groupBy("value")
        .agg(frequency.alias("holders"))
        .filter("holders > 1")
    )
    return frequencies, [
        float(totals.get(index, 1)) for index in range(len(_FREQUENCY_KEYS))
    ]


def _with_rarity(comparisons: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace the agreeing values with ``rarity``, their summed inverse-frequency weight in bits.

    The sum covers each agreeing identifier and the largest agreeing attribute combination. For a
    fuzzy address match, the more frequent of the two addresses is used.
    """
    frequencies, totals = _count_value_frequencies(profiles)
    terms = [
        (_hash_if_complete(fields, "_a"), total)
        for fields, total in zip(_FREQUENCY_KEYS, totals)
    ]
    slots = dict(zip(IDENTIFIERS, terms))
    attribute_terms = terms[len(IDENTIFIERS) :]
    slots["traits"] = (
        F.coalesce(*[value for value, _ in attribute_terms]),
        F.coalesce(
            *[F.when(value.isNotNull(), total) for value, total in attribute_terms]
        ),
    )
    slots["slip"] = (_hash_if_complete(["address"], "_b"), slots["address"][1])

    values = F.posexplode(F.array(*[value for value, _ in slots.values()])).alias(
        "slot", "value"
    )
    lookup_keys = where_not_null(comparisons.select("pair", values), "value")
    counts, weights = {}, {}
    for slot, (name, (value, total)) in enumerate(slots.items()):
        comparisons = comparisons.withColumn(
            f"{name}_total", F.when(value.isNotNull(), total)
        )
        counts[name] = F.max(F.when(F.col("slot") == slot, F.col("holders")))
        other_count = F.greatest(
            F.col(f"{name}_holders") - 1, F.lit(_UNSEEN_PSEUDOCOUNT)
        )
        weights[name] = F.log2(F.col(f"{name}_total") / other_count)
    weights["address"] = F.least(weights["address"], weights.pop("slip"))
    pair_freqs = lookup_join(lookup_keys, frequencies, ["value"], "inner").groupBy(
        "pair"
    )
    pair_freqs = pair_freqs.agg(
        *[count.alias(f"{name}_holders") for name, count in counts.items()]
    )
    rarity = sum(map(F.zeroifnull, weights.values())).alias("rarity")
    return comparisons.join(pair_freqs, "pair", "left").select(
        "copies_of", "record_a", "record_b", *FIELDS, rarity
    )


def _fit_match_model(
    comparisons: DataFrame, profile_count: int, iterations: int = 50
) -> MatchModel:
    """Fit by EM on agreement pattern counts: up to 3 ** len(FIELDS) patterns per rounded rarity.

    Only pairs that share an identifier are used for training. Otherwise a large housing tract
    would bias the model towards matching records with different addresses.
    """
    training_pairs = comparisons.filter(" OR ".join(IDENTIFIERS))
    patterns = training_pairs.groupBy(
        *FIELDS, F.round("rarity").alias("rarity")
    ).count()
    matrix = np.array(patterns.orderBy(*FIELDS, "rarity").collect(), dtype=float)
    matrix = matrix.reshape(-1, len(FIELDS) + 2)
    outcomes = matrix[:, :-2]
    rarity = matrix[:, -2]
    counts = matrix[:, -1]
    agree, disagree = outcomes == 1, outcomes == 0
    total_pairs = profile_count * (profile_count + 1) / 2 + 1

    m_probabilities = np.full(len(FIELDS), 0.9)
    match_count = counts.sum() / 2
    for _ in range(iterations):
        prior = float(np.log2((match_count + 1) / total_pairs))
        model = MatchModel(
            prior, np.log2(m_probabilities), np.log2(1 - m_probabilities)
        )
        weights = prior + rarity + agree @ model.agreeing + disagree @ model.differing
        expected_matches = counts / (1 + np.exp2(-weights))
        match_count = expected_matches.sum()
        m_probabilities = (expected_matches @ agree + 1) / (
            expected_matches @ (agree | disagree) + 2
        )
    return model
