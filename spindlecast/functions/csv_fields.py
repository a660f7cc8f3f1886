"""Column expressions for splitting CSV lines and strictly validating field types.

Spark's CSV reader matches columns by position, skips empty lines and casts leniently. These
expressions parse strictly instead, so that every line is either loaded or accounted for.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Possessive quantifiers keep matching time linear in the length of the line.
_FIELD_AND_COMMA_PATTERN = r'\G((?:"[^"]*+"|[^",]++)*+),'

# Bit flag for each column type, ordered from narrowest to widest.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _split_quoted_fields(text: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.transform(fields, _unquote)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quotes are unbalanced.

    Regex matching and unquoting are slow, so fields before the first quote use a plain split.
    """
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    prefix = F.substring_index(line, '"', 1)
    leading_len = F.length(prefix) - F.length(F.substring_index(prefix, ",", -1))
    leading_fields = F.when(
        prefix.contains(","), F.split(F.left(line, leading_len - 1), ",")
    ).otherwise(F.array())
    remaining_fields = _split_quoted_fields(F.substr(line, leading_len + 1))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        n_quotes % 2 == 0, F.concat(leading_fields, remaining_fields)
    )


def parse_strict_date(field: Column) -> Column:
    """Parse the field as a date. Return null unless it is a valid yyyy-MM-dd date."""
    return F.when(field.rlike(ISO_DATE_PATTERN), field.try_cast("date"))


def parse_finite_number(field: Column) -> Column:
    """Parse the field as a double. Return null unless it is a finite decimal number."""
    number = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number + 0.0)


def compatible_type_bits(field: Column) -> Column:
    """Return a :data:`TYPE_BITS` bitmask of the types that can represent a non-empty field."""
    double_bits = TYPE_BITS["double"]
    bigint_bits = TYPE_BITS["bigint"] | double_bits
    as_bigint = field.try_cast("bigint")
    integer_bits = (
        F.when(as_bigint.between(-(2**31), 2**31 - 1), TYPE_BITS["int"] | bigint_bits)
        .when(as_bigint.isNotNull(), bigint_bits)
        .otherwise(double_bits)
    )
    return (
        F.when(field.rlike(INTEGER_PATTERN), integer_bits)
        .when(field.rlike(DECIMAL_PATTERN), double_bits)
        .when(parse_strict_date(field).isNotNull(), TYPE_BITS["date"])
        .otherwise(0)
    )


def narrowest_type(bits: Column) -> Column:
    """Return the name of the narrowest type set in ``bits``, falling back to ``string``."""
    type_names = [
        F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return F.coalesce(*type_names, F.lit("string"))
