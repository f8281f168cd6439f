"""Checksum validation for identifiers, as column expressions. Separators within a value are ignored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The digit sum of 2 * d, indexed by digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
# The weights of a US bank routing number's digits, repeated from the right.
_ROUTING_WEIGHTS = (1, 7, 3)
# The check letter of a Spanish identity number for each remainder modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    doubled = F.lit([*_LUHN_DOUBLED_DIGITS])
    return (
        _weighted_digit_sum(
            value, lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit)
        )
        % 10
        == 0
    )


def passes_routing_check(value: Column) -> Column:
    return (
        _weighted_digit_sum(
            value, lambda digit, i: digit * F.lit([*_ROUTING_WEIGHTS])[i % 3]
        )
        % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check that an IBAN is 1 modulo 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    rotated = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[A-Z0-9]"),
        0,
    )
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def passes_mod_23(value: Column) -> Column:
    letter = F.substr(
        F.lit(_DNI_LETTERS), extract_digits(value).cast("int") % 23 + 1, F.lit(1)
    )
    return value.endswith(letter)


def _weighted_digit_sum(
    value: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``weight_fn(digit, index)`` over the digits, indexed from the right starting at 0."""
    digits = F.split(F.reverse(extract_digits(value)), "").cast("array<int>")
    return F.aggregate(F.transform(digits, weight_fn), F.lit(0), lambda acc, x: acc + x)
