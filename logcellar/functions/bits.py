"""Column expressions for sets of offsets stored as bitmasks.

A *word* is a range of 64 offsets that starts at a multiple of 64, and a *mask* is a BIGINT
with one bit per offset in that range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    length,
    lit,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

WORD_BITS = 6
WORD_SIZE = 1 << WORD_BITS


def word_index(offset: Column) -> Column:
    return shiftright(offset, WORD_BITS)


def offset_mask(offset: Column) -> Column:
    """Return a mask with only this offset's bit set."""
    return _shifted(1, offset.bitwiseAND(WORD_SIZE - 1))


def offset_at(word: Column, bit: Column) -> Column:
    return shiftleft(word, WORD_BITS) + bit


def has_bit(mask: Column, bit: Column) -> Column:
    return mask.bitwiseAND(_shifted(1, bit)) != 0


def clear_bits(mask: Column, bits_to_clear: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits_to_clear))


def bits_below(mask: Column, bit: Column) -> Column:
    """Keep the bits below position `bit`, which ranges from 0 to 64 inclusive."""
    return when(bit >= WORD_SIZE, mask).otherwise(clear_bits(mask, _shifted(-1, bit)))


def highest_bit(mask: Column) -> Column:
    """Return the position of the highest set bit, or null if no bit is set."""
    return when(mask != 0, length(F.bin(mask)) - 1)


def lowest_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit, or null if no bit is set."""
    return when(mask != 0, length(substring_index(F.bin(mask), "1", -1)))


def run_starts(mask: Column) -> Column:
    """Keep the lowest bit of each run of consecutive set bits within the word."""
    return clear_bits(mask, shiftleft(mask, 1))


def _shifted(value: int, n_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), n_bits.cast("int"))
