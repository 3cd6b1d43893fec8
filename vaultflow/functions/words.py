"""Decoding of 32-byte ABI words held as hex text.

A uint256 is decoded exactly into ``decimal(38,0)``: the word is checked
against 10^38 on its hex text first, then its low 128 bits are folded from
two 64-bit limbs. Larger values are flagged, never wrapped or nulled
silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultflow.sources.schemas import AMOUNT

# 10**38 as 32 lower-case hex digits: the first value decimal(38,0) cannot hold.
DECIMAL38_LIMIT_HEX = "4b3b4ca85a86c47a098a224000000000"
TWO_POW_64 = 18446744073709551616


def strip_0x(text: Column) -> Column:
    """Lower-case hex without a leading ``0x``."""
    low = F.lower(text)
    return F.when(low.startswith("0x"), F.substring(low, 3, 1 << 20)).otherwise(low)


def topic_word(topic: Column) -> Column:
    """The 64 lower-case hex digits of a topic."""
    return F.lpad(strip_0x(topic), 64, "0")


def data_word(data: Column, index: int) -> Column:
    """The ``index``-th 32-byte word (64 hex digits) of ``0x``-prefixed data."""
    return F.lower(F.substring(data, 3 + 64 * index, 64))


def word_overflows(word: Column) -> Column:
    """True when the unsigned word (64 lower-case hex digits) is 10^38 or more.

    10^38 needs 127 bits, so a smaller word has 32 leading zero digits and
    sorts below the limit's hex text; both are plain string comparisons.
    """
    return ~word.startswith("0" * 32) | (word >= F.lit("0" * 32 + DECIMAL38_LIMIT_HEX))


def word_to_decimal(word: Column) -> Column:
    """Exact unsigned value of a word below 10^38 as decimal(38,0).

    Words that overflow (see ``word_overflows``) give null.
    """
    high = F.conv(F.substring(word, 33, 16), 16, 10).cast(AMOUNT)
    low = F.conv(F.substring(word, 49, 16), 16, 10).cast(AMOUNT)
    return F.when(~word_overflows(word), (high * F.lit(str(TWO_POW_64)).cast(AMOUNT) + low).cast(AMOUNT))


def word_to_address(word: Column) -> Column:
    """Address argument: ``0x`` + the word's last 40 hex digits, lower case."""
    return F.concat(F.lit("0x"), F.lower(F.substring(word, 25, 40)))


def word_to_small_int(word: Column, hex_digits: int, dtype: str) -> Column:
    """Unsigned integer held in the word's low ``hex_digits`` hex digits."""
    return F.conv(F.substring(word, 65 - hex_digits, hex_digits), 16, 10).cast(dtype)
