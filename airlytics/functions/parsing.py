"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export uses for a missing value. Matched exactly and
# case-sensitively, with no trimming; the empty string is missing as well.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent. Words such as NaN or Infinity are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO 8601 date and time with seconds, an optional fraction and an optional
# zone (Z or +HH:MM / -HH:MM); T or a space separates date and time.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def missing_to_null(c: Column) -> Column:
    """Null for a missing-value token, the text unchanged otherwise."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def _number(ws: bool) -> str:
    core = DECIMAL_PATTERN[1:-1]
    return rf"^\s*{core}\s*$" if ws else DECIMAL_PATTERN


# The same number with outer white space allowed. Spark's cast from text to a
# number ignores outer white space itself, so no trimming pass is needed.
PADDED_DECIMAL_PATTERN = _number(True)


def parse_decimal(c: Column) -> Column:
    """Read a decimal number from text with outer white space; null if it is not one."""
    return F.when(c.rlike(PADDED_DECIMAL_PATTERN), c.cast("double"))


def parse_coordinates(c: Column) -> tuple[Column, Column]:
    """Split ``"lat, lon"`` text into two doubles.

    Outer white space is ignored and the text is split at commas. Two numeric
    parts give latitude and longitude, one numeric part gives a latitude and a
    null longitude, and anything else (three parts, a ``;`` separator, a word)
    nulls both. Degrees are not range-checked.
    """
    parts = F.split(c, ",")
    n = F.size(parts)
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    first_ok = first.rlike(PADDED_DECIMAL_PATTERN)
    second_ok = second.rlike(PADDED_DECIMAL_PATTERN)
    both = (n == 2) & first_ok & second_ok
    latitude = F.when(both | ((n == 1) & first_ok), first.cast("double"))
    longitude = F.when(both, second.cast("double"))
    return latitude, longitude


def parse_instant(c: Column) -> Column:
    """Read ISO 8601 text as an instant; text without a zone is taken as UTC.

    Anything else, including impossible dates such as February 30, gives null.
    The zone is made explicit before the cast, so the result does not depend
    on the session time zone.
    """
    # Past the pattern check, a zone is present exactly when the text ends in
    # Z or its sixth character from the end is a sign.
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(INSTANT_PATTERN), with_zone.try_cast("timestamp"))
