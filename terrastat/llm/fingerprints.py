"""Document fingerprints by winnowing.

Every run of K words is hashed. Of each window of W successive hashes the smallest is kept, the
rightmost one if several are equally small. Texts that share K + W - 1 words in a row therefore
share a kept hash, whatever surrounds the passage, though few hashes are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K, W = 5, 4
#: A mark holds 35 bits of a hash and below them 28 bits that fall with the position, so that the
#: smallest mark of a window is its smallest hash, the rightmost of equal ones.
POSITION_BITS = 28
#: Words are runs of letters and digits; every ideograph is a word of its own.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+|(?=\p{IsIdeographic})|(?<=\p{IsIdeographic})"


def text_words(text: str) -> Column:
    """Lower-case words of a text column; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed a single time, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def up_to(last: Column) -> Column:
    """0, 1 … last; nothing if last is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def word_marks(words: Column) -> Column:
    """Marks of all runs of ``K`` words (a shorter text is one run)."""
    last = (1 << POSITION_BITS) - 1
    runs = up_to(F.when(F.size(words) > 0, F.greatest(F.size(words) - K, F.lit(0))).otherwise(-1))
    return F.transform(runs, lambda i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + j) for j in range(K))), 64 - 35), POSITION_BITS)
        + (F.lit(last) - i).cast("bigint"))


def smallest_of(marks: Column, places: Column) -> Column:
    """For each place the smallest of the ``W`` marks that start there."""
    return F.transform(places, lambda i: F.least(*(F.get(marks, i + j) for j in range(W))))


def smallest_marks(marks: Column) -> Column:
    """The smallest mark of every window, in text order and each once."""
    windows = up_to(F.when(F.size(marks) > 0, F.greatest(F.size(marks) - W, F.lit(0))).otherwise(-1))
    return F.array_distinct(smallest_of(marks, windows))


def fingerprint(text: str) -> Column:
    """Marks that make up the fingerprint of a whole text, as an array of bigint.

    NULL texts and texts without letters or digits have no marks. Equal texts get equal marks.
    """
    return once(once(text_words(text), word_marks), smallest_marks)


def positions(marks: str) -> Column:
    """Number of the first word of each kept run, counted from 0."""
    last = (1 << POSITION_BITS) - 1
    return F.transform(marks, lambda m: F.lit(last) - m.bitwiseAND(F.lit(last)))


def hashes(marks: str) -> Column:
    """Kept hashes without their positions, each once."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, POSITION_BITS)))


def shown(marks: str) -> Column:
    """The fingerprint as text: hexadecimal marks, joined by a space."""
    return F.array_join(F.transform(marks, lambda m: F.hex(m)), " ")


def likeness(a: str, b: str) -> Column:
    """Shared part (0 to 1) of the hashes of two ``hashes`` columns; 1 if both have none."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / either)
