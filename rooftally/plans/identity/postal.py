"""Parse street addresses into components, standardized to USPS abbreviations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import empty_to_null, fold_text, replace_values
from rooftally.operators.filters import pushdown_barrier

# USPS abbreviations mapped to their space-separated variants.
DIRECTIONS = {
    "N": "NORTH",
    "S": "SOUTH",
    "E": "EAST",
    "W": "WEST",
    "NE": "NORTHEAST",
    "NW": "NORTHWEST",
    "SE": "SOUTHEAST",
    "SW": "SOUTHWEST",
}
SUFFIXES = {
    "ALY": "ALLEY",
    "AVE": "AVENUE AV AVEN",
    "BLVD": "BOULEVARD BOUL",
    "BND": "BEND",
    "CIR": "CIRCLE CIRC",
    "CRES": "CRESCENT",
    "CT": "COURT CRT",
    "CV": "COVE",
    "DR": "DRIVE DRV",
    "EXPY": "EXPRESSWAY",
    "FWY": "FREEWAY",
    "HWY": "HIGHWAY",
    "LN": "LANE",
    "LOOP": "",
    "PASS": "",
    "PATH": "",
    "PIKE": "",
    "PKWY": "PARKWAY PKY",
    "PL": "PLACE",
    "PLZ": "PLAZA",
    "PT": "POINT",
    "RD": "ROAD",
    "ROW": "",
    "RTE": "ROUTE RT",
    "RUN": "",
    "SQ": "SQUARE",
    "ST": "STREET STR",
    "TER": "TERRACE TERR",
    "TPKE": "TURNPIKE",
    "TRCE": "TRACE",
    "TRL": "TRAIL TR",
    "WALK": "",
    "WAY": "WY",
    "XING": "CROSSING",
}
UNIT_DESIGNATORS = "APARTMENT APT BLDG BUILDING FLOOR FL LOTS LOT ROOM RM SPACE SPC SUITE STE UNITS UNIT"
# Words that identify a unit without a number.
UNIT_LOCATIONS = "BASEMENT BSMT FRONT FRNT LOWER LOWR PENTHOUSE PH REAR UPPER UPPR"

# Placeholder for an unassigned house number; zeros, TBD and TBA are normalized to it.
MISSING_HOUSE_NUMBER = "0"

_STREET_PARTS = {
    "house_number": {},
    "direction": DIRECTIONS,
    "street": {},
    "suffix": SUFFIXES,
    "post_direction": DIRECTIONS,
}

_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_PLAIN = "AAAAAACEEEEIIIINOOOOOOUUUUY"
_STRIPPED_CHARS = ".'’\""


def _build_abbreviation_map(variants: dict[str, str]) -> dict[str, str]:
    return {
        word: abbrev
        for abbrev, aliases in variants.items()
        for word in [abbrev, *aliases.split()]
    }


_DIRECTION = "|".join(_build_abbreviation_map(DIRECTIONS))
_SUFFIX = "|".join(_build_abbreviation_map(SUFFIXES))
_UNIT_DESIGNATOR = "|".join(UNIT_DESIGNATORS.split())
_UNIT_PREFIX = rf"(?:(?:{_UNIT_DESIGNATOR}|#) )"
_UNIT_LOCATION = "|".join(UNIT_LOCATIONS.split())
_UNIT_NAME = rf"(?:[A-Z]{{0,2}}-?[0-9][A-Z0-9/-]*+|(?:{_UNIT_LOCATION}|[A-Z])\b)"
_UNIT_HINT = (
    rf"(?:#|\b(?:{_UNIT_DESIGNATOR}|{_UNIT_LOCATION})\b| - {_UNIT_NAME}(?= - |\z))"
)

# Require a designator and an identifier like 12, 4B or A, so "7 LOT RD" parses as a street.
_UNIT = (
    rf" ({_UNIT_PREFIX}++{_UNIT_NAME}(?: (?:& )?{_UNIT_PREFIX}*+{_UNIT_NAME})*+|# .+)\z"
)

# A remark starts at a " - " after the street suffix and all unit indicators. It must have
# multiple words, since a single word may distinguish two units.
_BEFORE_REMARK = rf"^(?>.+? (?:{_SUFFIX})\b)(?:.*{_UNIT_HINT})?+.*?(?= - [^ ]++ [^ ])"

# (pattern, replacement) pairs, applied in order to normalize an address line.
_CLEANUP_RULES = [
    (" {2,}", " "),
    (r"^ | \z", ""),
    (r"^(?:0++|TBD|TBA)(?= |\z)", MISSING_HOUSE_NUMBER),
    (r"^([0-9]++[A-Z]?) ?- ?([0-9]++)(?= |\z)", "$1-$2"),
    (rf" - (?={_UNIT_NAME}\z)", " # "),
    (" -(?= )", ""),
]

# A predirectional must be followed by a street name: in "12 NORTH ST", NORTH is the name.
_ADDRESS_LINE = (
    r"^(?:([0-9]++[A-Z]?(?:-[0-9]++)?(?: [0-9]/[0-9])?)(?: |\z))?"
    rf"(?:({_DIRECTION}) (?!(?:{_SUFFIX})(?: (?:{_DIRECTION}))?\z))?"
    rf"(.*?)(?:(?: ({_SUFFIX})|(?<=[0-9]))(?: ({_DIRECTION}))?)?\z"
)

# Matches the suffix inside a route name such as "COUNTY ROAD 89".
_ROUTE = rf"(?<![^ ])(?:{_SUFFIX})(?= (?:[0-9]++[A-Z]?|[A-Z])\z)"


def standardize(df: DataFrame) -> DataFrame:
    """Add the parsed components of ``street_address`` and the combined ``standard_address``.

    The components are ``house_number``, ``direction``, ``street``, ``suffix``, ``post_direction``
    and ``unit``: upper case, without accents or punctuation, abbreviated, and null where absent.
    Free text after a complete street line and " - " goes to ``remark``, unless it names a unit.
    Unrecognized tokens stay in ``street``, so none are dropped.
    """
    before_remark = F.coalesce(
        empty_to_null(F.regexp_extract("_text", _BEFORE_REMARK, 0)), "_text"
    )
    line = F.translate("_head", f"{_ACCENTED},{_STRIPPED_CHARS}", f"{_PLAIN} ")
    line = F.replace(line, F.lit("#"), F.lit(" # "))
    for pattern, replacement in _CLEANUP_RULES:
        line = F.regexp_replace(line, pattern, replacement)
    without_unit = F.left("_line", F.length("_line") - F.length("_unit"))
    unit_names = F.regexp_replace(
        F.trim("_unit"), rf"(?<![^ ])(?:{_UNIT_PREFIX}|& )", ""
    )
    remark = F.substr("_text", F.length("_head") + len(" - ") + 1)
    parts = F.split(
        F.regexp_replace(without_unit, _ADDRESS_LINE, "$1,$2,$3,$4,$5"), ","
    )
    street_parts = [
        replace_values(
            empty_to_null(F.get("_parts", i)), _build_abbreviation_map(variants)
        ).alias(name)
        for i, (name, variants) in enumerate(_STREET_PARTS.items())
    ]
    route_suffix = replace_values(
        F.regexp_extract("street", _ROUTE, 0), _build_abbreviation_map(SUFFIXES)
    )
    standard_address = F.concat_ws(" ", *_STREET_PARTS, F.concat(F.lit("# "), "unit"))
    return (
        df.withColumn("_text", pushdown_barrier(F.upper(fold_text("street_address"))))
        .withColumn("_head", before_remark)
        .withColumn("_line", line)
        .withColumn("_unit", F.regexp_extract("_line", _UNIT, 0))
        .withColumn("_parts", pushdown_barrier(parts))
        .select(
            *df.columns,
            *street_parts,
            empty_to_null(unit_names).alias("unit"),
            empty_to_null(remark).alias("remark"),
        )
        .withColumn("street", F.regexp_replace("street", F.lit(_ROUTE), route_suffix))
        .withColumn("standard_address", empty_to_null(standard_address))
    )
