"""Integer sets represented as 64-bit bitmasks.

Grouping by `word_index` and aggregating each value's `bit_mask` with `bit_or` represents a set
exactly. Counter values are dense, so partial aggregation greatly reduces the rows to shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

WORD_BITS = 64


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that contains the value."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return the single-bit mask for the value within its word."""
    return _shift_to_position(1, value)


def is_bit_set(mask: Column, value: Column) -> Column:
    """Return whether the value's bit is set in its word's mask."""
    return mask.bitwiseAND(bit_mask(value)) != 0


def bits_below(mask: Column, value: Column) -> Column:
    """Return the mask of the value's word, keeping only the bits for lower values."""
    return mask.bitwiseAND(bitwise_not(_shift_to_position(-1, value)))


def highest_set_value(word_idx: Column, mask: Column) -> Column:
    """Return the highest value set in the mask, or null if the mask is empty."""
    return when(mask != 0, word_idx * WORD_BITS + (length(F.bin(mask)) - 1))


def word_values(word_idx: Column) -> Column:
    """Return an array of all values covered by the given word."""
    first_value = word_idx * WORD_BITS
    return sequence(first_value, first_value + (WORD_BITS - 1))


def _shift_to_position(bits: int, value: Column) -> Column:
    return call_function(
        "shiftleft", lit(bits).cast("bigint"), value.bitwiseAND(WORD_BITS - 1)
    )
