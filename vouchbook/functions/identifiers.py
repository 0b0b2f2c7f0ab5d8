"""Normalize phone numbers and referral codes, which are identifiers that spreadsheets store as numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid phone number has 7 to 15 digits and is not the placeholder that offices enter for a missing number.
MIN_PHONE = 1_000_000
MAX_PHONE = 999_999_999_999_999
PLACEHOLDER_PHONE = 999_999_999_999

# Casting to string uses scientific notation for very small or large values, and Java 17 can emit a redundant or wrong
# last digit. These SQL lambdas convert a positive double, in order, to an exact integer times a power of two; its first
# 31 decimal digits; the shortest, closest digit sequence that round-trips; and finally plain decimal notation.
_STEPS_TO_PLAIN_DECIMAL = (
    "x -> named_struct('x', x, 'twos', int(greatest(floor(log2(x)) - 54, -1074)))",
    "n -> named_struct('x', n.x, 'twos', n.twos, 'whole', string(bigint(n.x / pow(2, n.twos))))",
    """n -> aggregate(
        array_repeat(if(n.twos > 0, 2BD, 5BD), abs(n.twos)),
        named_struct(
            'lead', CAST(overlay(n.whole, '.', 2, 0) AS decimal(31, 30)),
            'power', length(n.whole) - 1 + least(n.twos, 0)),
        (so_far, factor) -> named_struct(
            'lead', CAST(so_far.lead * factor * if(so_far.lead * factor < 10, 1.0, 0.1) AS decimal(31, 30)),
            'power', so_far.power + int(so_far.lead * factor >= 10)),
        exact -> named_struct('x', n.x, 'digits', replace(string(exact.lead), '.'), 'power', exact.power))""",
    """n -> filter(
        flatten(transform(sequence(1, 17), kept -> transform(
            array(
                bigint(bround(CAST(overlay(left(n.digits, kept + 20), '.', kept + 1, 0) AS decimal(38, 20)))),
                bigint(left(n.digits, kept)) + 1),
            whole -> named_struct('digits', string(whole), 'power', n.power + length(string(whole)) - kept)))),
        short -> double(short.digits || 'e' || (short.power + 1 - length(short.digits))) = n.x)[0]""",
    "n -> overlay(repeat('0', -n.power) || n.digits || repeat('0', n.power), '.', greatest(n.power, 0) + 2, 0)",
    "plain -> regexp_replace(plain, '[.]?0*$', '')",
)


def number_as_text(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal, with no exponent or ``.0``; null for NaN or infinity."""
    magnitude = F.abs(number)
    # Lambdas keep this rare fallback out of codegen, where the larger generated code would slow down every row.
    fallback = F.array(magnitude)
    for step in _STEPS_TO_PLAIN_DECIMAL:
        fallback = F.call_function("transform", fallback, F.expr(step))
    signed_text = F.concat(F.when(number < 0, "-").otherwise(""), fallback[0])
    is_exact_integer = (magnitude < 2.0**53) & (number == F.rint(number))
    return F.when(is_exact_integer, number.cast("bigint").cast("string")).when(
        magnitude < float("inf"), signed_text
    )


def usable_phone(number: Column) -> Column:
    """Cast a phone number to a ``bigint`` join key; null for non-integers, placeholders and invalid lengths."""
    phone = F.when(number.between(MIN_PHONE, MAX_PHONE), number.cast("bigint"))
    return F.when((phone == number) & (number != PLACEHOLDER_PHONE), phone)


def extract_number(text: Column) -> Column:
    """Strip non-digit characters and cast to ``bigint``, returning null on overflow or if no digits remain."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("bigint")
