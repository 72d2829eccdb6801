"""Bitmap encoding for integer sets, with 64 consecutive integers per bigint word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def bitmap_word_index(value: Column) -> Column:
    """Return the index of the bitmap word that contains ``value``."""
    return shiftright(value, 6)


def bitmap_bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
