"""Order-independent decimal summation of monetary amounts, so that 1.1 + 2.2 equals 3.3.

Amounts are summed by their printed decimal value. A single decimal type covers the standard range: amounts below
10^12 with at most 15 decimal places. Any other amount is assigned to a magnitude band that spans ten orders of
magnitude and has its own decimal scale. Each band is summed exactly, and only the final sums are rounded to doubles.

Spark casts between double and decimal via strings, which is slow. Amounts that fit in micros (below 10^9 with at most
six decimal places) take an arithmetic fast path that gives identical results.
"""

from collections.abc import Sequence
from typing import NamedTuple

# The few doubles below this band are clamped into it, which frees one bigint bit to flag amounts that don't fit micros.
_MIN_MAGNITUDE_BAND = -32
_HIGH_PRECISION_BIT = 63
_DIGITS = 17


def _to_micros(amount: str) -> str:
    return f"rint({amount} * 1E6D)"


def _fits_micros(amount: str) -> str:
    return f"(abs({amount}) < 1E9D AND {_to_micros(amount)} / 1E6D = {amount})"


def _to_decimal(amount: str) -> str:
    return f"try_cast({amount} AS decimal(27, 15))"


def _fits_decimal(amount: str) -> str:
    return f"double({_to_decimal(amount)}) <=> {amount}"


def _magnitude_band(amount: str) -> str:
    has_band = f"abs({amount}) < double('inf') AND NOT {_fits_decimal(amount)}"
    return f"CASE WHEN {has_band} THEN greatest(floor(log10(abs({amount})) / 10), {_MIN_MAGNITUDE_BAND}) END"


def add(*amounts: str) -> str:
    """Return SQL for the row-wise sum of a few amounts, rounded only once if all are in the standard range."""
    exact_sum = f"double({' + '.join(map(_to_decimal, amounts))})"
    return f"""CASE
        WHEN {" AND ".join(map(_fits_micros, amounts))} THEN (0D + {" + ".join(map(_to_micros, amounts))}) / 1E6D
        WHEN {" AND ".join(map(_fits_decimal, amounts))} THEN {exact_sum}
        ELSE {" + ".join(amounts)}
    END"""


def magnitude_band_mask(*amounts: str) -> str:
    """Return SQL for a bigint bitmask of the bands used, plus a flag bit if a finite amount does not fit in micros."""

    def to_mask(amount: str) -> str:
        band_bit = f"coalesce(shiftleft(1L, int({_magnitude_band(amount)}) - ({_MIN_MAGNITUDE_BAND})), 0)"
        return f"if(abs({amount}) < double('inf') AND NOT {_fits_micros(amount)}, shiftleft(1L, {_HIGH_PRECISION_BIT}) | {band_bit}, 0)"

    return " | ".join(map(to_mask, amounts))


class Bands(NamedTuple):
    """Magnitude bands needed beyond the standard range. Most tables need none and fit in micros (``all_short``)."""

    numbers: tuple[int, ...]
    all_short: bool = False

    @classmethod
    def from_bits(cls, mask: int) -> "Bands":
        """Decode a bitmask produced by :func:`magnitude_band_mask`."""
        return cls(
            tuple(
                _MIN_MAGNITUDE_BAND + bit
                for bit in range(_HIGH_PRECISION_BIT)
                if mask >> bit & 1
            ),
            all_short=not mask,
        )

    def split(self, amount: str) -> list[str]:
        """Split an amount into one scaled integer per band, at most one of them non-zero. Infinity counts as zero.

        Integers are used because Spark reduces scale to preserve range when it adds high-precision decimals.
        """
        fits = _fits_decimal(amount)
        scaled = f"CAST({_to_decimal(amount)} * 1E15BD AS decimal(27, 0))"
        if self.all_short:
            fits = _fits_micros(amount)
            scaled = f"CAST(bigint({_to_micros(amount)}) AS decimal(15, 0))"
        is_covered = " OR ".join(
            [
                f"abs({amount}) = double('inf')",
                *(f"{_magnitude_band(amount)} = {n}" for n in self.numbers),
            ]
        )
        parts = [
            f"CASE WHEN {fits} THEN {scaled} WHEN {is_covered} THEN 0 "
            "ELSE raise_error('The amounts have changed since they were measured.') END"
        ]
        mantissa, exponent = (
            f"get(split(string({amount}), 'E'), {index})" for index in (0, 1)
        )
        for band in self.numbers:
            shifted = f"concat({mantissa}, 'E', coalesce(int({exponent}), 0) + {_DIGITS - 10 * band})"
            parts.append(
                f"if({_magnitude_band(amount)} = {band}, CAST({shifted} AS decimal(28, 0)), 0)"
            )
        return parts

    def join(self, sums: Sequence[str]) -> str:
        """Return SQL that combines the per-band sums of split amounts into a double."""
        if self.all_short:
            [total] = sums
            # Integers up to 2^53 are exact as doubles, so the division is the only rounding step.
            return f"if(abs({total}) <= {2**53}, double(bigint({total})) / 1E6D, double(concat({total}, 'E-6')))"
        exponents = [-15, *(10 * band - _DIGITS for band in self.numbers)]
        return "({})".format(
            " + ".join(
                f"double(concat({part}, 'E{power}'))"
                for part, power in zip(sums, exponents)
            )
        )
