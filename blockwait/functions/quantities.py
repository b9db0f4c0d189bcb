"""Hex quantity decoding and ether unit conversions.

A quantity is ``0x`` followed by one or more hex digits and nothing else. Decoding never raises: malformed input and
values that overflow the target type return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    least,
    lit,
    substr,
    substring,
    when,
)

# Powers of ten between wei and the two larger units.
GWEI_DIGITS = 9
ETHER_DIGITS = 18

# Charts group gas prices into bands of this many gwei; the last band is open-ended.
BAND_WIDTH = 10
TOP_BAND = 200

_HEX = "[0-9a-fA-F]"

# ``conv`` is limited to 64 bits, so larger values are decoded as two halves of this many digits.
_HALF_HEX_DIGITS = 15


def is_quantity(text: Column) -> Column:
    """Check whether the text is a hex quantity of any size."""
    return text.rlike(rf"\A0x{_HEX}+\z")


def fits_long(text: Column) -> Column:
    """Check whether the text is a hex quantity below 2^63."""
    return text.rlike(rf"\A0x0*(?:{_HEX}{{1,15}}|[1-7]{_HEX}{{15}})\z")


def fits_decimal(text: Column) -> Column:
    """Check whether the text is a hex quantity below 2^120."""
    return text.rlike(rf"\A0x0*{_HEX}{{1,{2 * _HALF_HEX_DIGITS}}}\z")


def _strip_hex_prefix(text: Column) -> Column:
    return substr(text, lit(3))


def decode_long(text: Column) -> Column:
    """Decode a hex quantity below 2^63 to a bigint."""
    return when(
        fits_long(text),
        conv(substring(_strip_hex_prefix(text), -16, 16), 16, 10).cast("bigint"),
    )


def decode_decimal(text: Column) -> Column:
    """Decode a hex quantity below 2^120 to an exact decimal(38,0)."""
    padded = concat(lit("0" * 2 * _HALF_HEX_DIGITS), _strip_hex_prefix(text))
    high, low = (
        conv(substring(padded, start, _HALF_HEX_DIGITS), 16, 10)
        .cast("bigint")
        .cast("decimal(19,0)")
        for start in (-2 * _HALF_HEX_DIGITS, -_HALF_HEX_DIGITS)
    )
    return when(
        fits_decimal(text),
        (high * lit(16**_HALF_HEX_DIGITS) + low).cast("decimal(38,0)"),
    )


def _shift_decimal_point(wei: Column, places: int, data_type: str) -> Column:
    # Decimal division keeps only six places and double division rounds twice; casting scientific notation avoids both.
    return concat(wei.cast("string"), lit(f"E-{places}")).cast(data_type)


def whole_gwei(wei: Column) -> Column:
    """Convert wei to gwei, rounding down. This is the wait model's input feature."""
    return call_function("div", wei, lit(10**GWEI_DIGITS))


def fractional_gwei(wei: Column) -> Column:
    """Convert wei to gwei, rounded to the nearest double."""
    return _shift_decimal_point(wei, GWEI_DIGITS, "double")


def exact_gwei(wei: Column) -> Column:
    """Convert wei to gwei as an exact decimal."""
    return _shift_decimal_point(wei, GWEI_DIGITS, "decimal(19,9)")


def ether(wei: Column) -> Column:
    """Convert wei to ether, rounded to the nearest double."""
    return _shift_decimal_point(wei, ETHER_DIGITS, "double")


def exact_ether(wei: Column) -> Column:
    """Convert wei to ether as an exact decimal."""
    return _shift_decimal_point(wei, ETHER_DIGITS, "decimal(38,18)")


def _wei_remainder(wei: Column) -> Column:
    return (wei % lit(10**ETHER_DIGITS)).cast("bigint")


def legacy_ether(wei: Column) -> Column:
    """Convert wei to ether as legacy indexes store it, dropping the fraction's leading zeros (1.05 becomes 1.5)."""
    integer_part = call_function("div", wei, lit(10**ETHER_DIGITS))
    return concat(
        integer_part.cast("string"), lit("."), _wei_remainder(wei).cast("string")
    ).cast("double")


def legacy_ether_is_wrong(wei: Column) -> Column:
    """Check whether the fractional part has leading zeros that :func:`legacy_ether` would drop."""
    return _wei_remainder(wei).between(1, 10 ** (ETHER_DIGITS - 1) - 1)


def price_band(gwei: Column) -> Column:
    """Return the lower bound, in whole gwei, of the band containing the price."""
    return least(gwei - gwei % BAND_WIDTH, lit(TOP_BAND)).cast("int")
