"""Text expressions: tokenising, prefixing and casting to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separator: any run of characters other than ASCII letters and the apostrophe.
# Accented and non-Latin letters and digits therefore split words ("café" -> "caf").
WORD_SEPARATOR = "[^a-zA-Z']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(line: Column | str, pattern: str = WORD_SEPARATOR) -> Column:
    """Array of the non-empty tokens of ``line`` split on ``pattern``; case is kept."""
    return F.filter(F.split(_col(line), pattern), lambda w: F.length(w) > 0)


def word_count(line: Column | str, pattern: str = WORD_SEPARATOR) -> Column:
    """Number of non-empty tokens in ``line``, computed without exploding rows."""
    return F.coalesce(F.size(word_tokens(line, pattern)), F.lit(0)).cast("long")


def non_empty(s: Column | str) -> Column:
    """True for a non-null, non-empty string."""
    return F.length(_col(s)) > 0


def prefixed(prefix: str, value: Column | str) -> Column:
    """``prefix`` followed by ``value`` as text; null stays null."""
    return F.concat(F.lit(prefix), _col(value).cast("string"))


def as_text(value: Column | str) -> Column:
    """A number, id or name as text (decimal for integers)."""
    return _col(value).cast("string")
