"""Expressions for trimming, padding and comparing strings."""

import re
import string
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions import ColumnOrName

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# No code point at or above this one has an ASCII character in its canonical decomposition.
_END_OF_ASCII_BASES = 0x2300


def _build_ascii_uppercase_map() -> dict[str, str]:
    """Map lowercase ASCII letters, and characters with an ASCII NFD base, to uppercase ASCII."""
    uppercase_map = dict(zip(string.ascii_lowercase, string.ascii_uppercase))
    for character in map(chr, range(0x80, _END_OF_ASCII_BASES)):
        base = unicodedata.normalize("NFD", character)[0]
        if base.isascii():
            uppercase_map[character] = base.upper()
    return uppercase_map


_ASCII_UPPERCASE_MAP = _build_ascii_uppercase_map()


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates longer strings."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name to trimmed uppercase ASCII so that spelling variants compare equal.

    Accents are stripped; characters with no ASCII base letter, such as 'œ', are dropped.
    """
    upper = F.translate(
        name, "".join(_ASCII_UPPERCASE_MAP), "".join(_ASCII_UPPERCASE_MAP.values())
    )
    folded = trim(F.regexp_replace(upper, r"[^\x00-\x7F]+", ""))
    # Fast path: most names are already normalized, and checking is much cheaper than ASCII folding.
    is_folded = F.regexp_like(name, F.lit(r"\A[A-Z]++(?:[ -][A-Z]++)*+\z"))
    return F.when(is_folded, F.col(name) if isinstance(name, str) else name).otherwise(
        folded
    )


def contains_all(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains every keyword, ignoring case."""
    return text.rlike(
        r"(?isu)\A" + "".join(f"(?=.*{re.escape(word)})" for word in keywords)
    )


def contains_any(
    text: Column, keywords: Iterable[str], *, ignore_case: bool = True
) -> Column:
    """Return whether the text contains at least one of the keywords."""
    flags = "(?iu)" if ignore_case else ""
    return text.rlike(flags + "|".join(map(re.escape, keywords)))


def equals_ignoring_case(text: Column, word: str) -> Column:
    """Return whether the text equals ``word``, ignoring case."""
    return text.rlike(rf"(?iu)\A{re.escape(word)}\z")
