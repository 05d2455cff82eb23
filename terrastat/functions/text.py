"""Text column expressions: trimming, blank handling, and the register's text matching rules.

Matching follows the register's long-standing rules: case is folded for the letters A–Z only
(accented capitals such as 'É' are left alone), '%' in a search text matches any run and '_'
any one character, and a backslash is an ordinary character.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a field: every character Python's str.isspace() accepts
# (tab, newline, the U+001C..U+001F separators, U+0085, no-break space, the U+2000 block,
# U+3000 ...). Derived from the rule rather than typed out.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_FOLD_TABLE = str.maketrans(UPPER_ASCII, LOWER_ASCII)

# Tokens a feed uses for a missing value.
MISSING_TOKENS = ("nan",)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uni_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (incl. no-break space, U+001C–U+001F)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case the letters A–Z only; every other character is unchanged."""
    return F.translate(col_of(c), UPPER_ASCII, LOWER_ASCII)


def fold_text(text: str) -> str:
    """Python twin of ``ascii_lower`` for parameters."""
    return text.translate(_FOLD_TABLE)


def like_pattern(text: str) -> str:
    """'%text%' with A–Z folded, '%' and '_' kept as wildcards and '\\' made literal."""
    return "%" + fold_text(text).replace("\\", "\\\\") + "%"


def contains_ci(c: str | Column, text: str) -> Column:
    """True where the column contains ``text`` under A–Z-only folding and LIKE wildcards."""
    return ascii_lower(c).like(like_pattern(text))


def any_contains(cols: list[str | Column], text: str) -> Column:
    """OR of ``contains_ci`` over several columns (NULL columns never match)."""
    return reduce(lambda a, b: a | b, [F.coalesce(contains_ci(c, text), F.lit(False))
                                       for c in cols])


def non_blank(c: str | Column) -> Column:
    """Not NULL and not the empty string (a value of spaces is not blank)."""
    c = col_of(c)
    return c.isNotNull() & (c != "")


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def is_missing_token(c: str | Column) -> Column:
    return col_of(c).isin(*MISSING_TOKENS)


# Status classes of a site.
def is_public(status: str | Column = "status") -> Column:
    return contains_ci(status, "public")


def is_private(status: str | Column = "status") -> Column:
    return contains_ci(status, "privé")


def is_community(status: str | Column = "status", narrow: bool = False) -> Column:
    """'%com_ass%' ('_' is any character), or — unless narrow — containing 'communautaire'."""
    base = contains_ci(status, "com_ass")
    return base if narrow else base | contains_ci(status, "communautaire")


_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def numeric_text(text: str | None) -> float | None:
    """Numeric value of a key typed as text (' 12 ', '12.0' → 12.0); None when not a number."""
    if text is None:
        return None
    stripped = text.strip()
    return float(stripped) if _NUMBER.match(stripped) else None


def key_equals(c: str | Column, text: str) -> Column:
    """Integer key equal to a number typed as text; non-numeric text matches nothing."""
    value = numeric_text(text)
    if value is None:
        return F.lit(False)
    if value != int(value):
        return F.lit(False)
    # An integer literal lets the comparison reach the Parquet scan.
    return col_of(c) == F.lit(int(text.strip()) if text.strip().lstrip("+-").isdigit() else int(value))


def is_given(value: str | None) -> bool:
    """A filter parameter applies only when it is non-blank after trimming."""
    return value is not None and value.strip() != ""


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters (U+00C0–U+024F, U+1E00–U+1EFF) and their base letters, by Unicode
    decomposition."""
    src, dst = [], []
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_accents(c: str | Column) -> Column:
    """Base letters, whether accents are part of a letter or follow it as combining marks."""
    return F.regexp_replace(F.translate(col_of(c), ACCENTED, UNACCENTED), r"\p{M}", "")


def normalise_name(c: str | Column) -> Column:
    """Lower case, accents removed, white-space runs as one space, trimmed."""
    folded = strip_accents(F.lower(col_of(c)))
    return uni_trim(F.regexp_replace(folded, r"(?U)\s+", " "))
