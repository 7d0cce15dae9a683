"""Parse raw string columns into typed values.

Spark's casts are too permissive (``nan``, ``1e3``, ``2016-1-5``) and raise under ANSI mode, so
each parser validates the format first. Invalid values become null.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *(-?[0-9]+)(\.0+)? *\z"
# Validate ranges before casting, because 90.000000000000000001 rounds to 90 as a double.
_LATITUDE_PATTERN = r"^ *-?0*([0-8]?[0-9](\.[0-9]+)?|90(\.0+)?) *\z"
_LONGITUDE_PATTERN = r"^ *-?0*((1[0-7]|[0-9])?[0-9](\.[0-9]+)?|180(\.0+)?) *\z"
# Hex-escaped so that quotes and brackets are safe in a character class inside a SQL literal.
_PUNCTUATION_EXCEPT_COMMA = "".join(
    rf"\x{ord(c):x}" for c in string.punctuation if c != ","
)

MONEY_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(8,2)"


def quote_identifier(name: str) -> str:
    """Quote and escape an arbitrary column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text(column: str) -> Column:
    """Replace null with an empty string, leaving other values unchanged."""
    return F.expr(f"coalesce({column}, '')")


def trimmed(column: str) -> Column:
    """Trim leading and trailing spaces and replace null with an empty string."""
    return F.expr(f"coalesce(trim({column}), '')")


def bare_amount(column: str) -> Column:
    """Strip dollar signs and thousands separators from a price string."""
    return F.expr(_strip_currency_sql(column))


def money(column: str) -> Column:
    """Parse a price such as ``$1,250.00`` into an exact decimal."""
    return _cast_if_matches(_strip_currency_sql(column), _NUMBER_PATTERN, MONEY_TYPE)


def rate(column: str) -> Column:
    """Parse a plain number into a decimal with scale 2."""
    return _cast_if_matches(column, _NUMBER_PATTERN, RATE_TYPE)


def whole_number(column: str, sql_type: str = "int") -> Column:
    """Parse an integer: ``2.0`` becomes 2 and ``1.5`` becomes null."""
    digits = f"nullif(regexp_extract({column}, r'{_INTEGER_PATTERN}', 1), '')"
    return F.expr(f"try_cast({digits} AS {sql_type})")


def identifier(column: str) -> Column:
    """Parse a 64-bit integer id."""
    return whole_number(column, "bigint")


def latitude(column: str) -> Column:
    """Parse a latitude between -90 and 90 degrees."""
    return _cast_if_matches(column, _LATITUDE_PATTERN, "double")


def longitude(column: str) -> Column:
    """Parse a longitude between -180 and 180 degrees."""
    return _cast_if_matches(column, _LONGITUDE_PATTERN, "double")


def day(column: str) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    # These checks and the cast enforce the format; a regex would double the calendar scan cost.
    is_valid_format = (
        f"octet_length({column}) = 10 AND {column} > '0001' AND instr({column}, '-') = 5"
        f" AND substr({column}, 8, 1) = '-' AND substr({column}, 10) BETWEEN '0' AND '9'"
    )
    return F.expr(f"if({is_valid_format}, try_cast({column} AS date), NULL)")


def flag(column: str) -> Column:
    """Parse ``t`` as true, ``f`` as false and anything else as null."""
    return F.expr(f"CASE {column} WHEN 't' THEN true WHEN 'f' THEN false END")


def amenity_set(column: str) -> Column:
    """``{TV,"Tea/Coffee Set",tv}`` as the sorted set ``[teacoffee set, tv]``."""
    cleaned = f"regexp_replace(lower(coalesce({column}, '')), r'[{_PUNCTUATION_EXCEPT_COMMA}]', '')"
    amenities = f"transform(split({cleaned}, ','), piece -> trim(piece))"
    return F.expr(f"sort_array(array_distinct(array_remove({amenities}, '')))")


def _strip_currency_sql(column: str) -> str:
    return f"replace(replace({column}, '$'), ',')"


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> Column:
    return F.expr(
        f"if({column} RLIKE r'{pattern}', try_cast({column} AS {sql_type}), NULL)"
    )
