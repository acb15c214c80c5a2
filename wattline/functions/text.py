"""Text cleaning for matching labels and building codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinary white space plus the non-breaking and ideographic spaces that landed files carry.
_SPACES = r"[\s\u00a0\u3000]"


def normalize_text(c: Column) -> Column:
    """Normalise a label for keyword matching.

    ``$`` becomes ``dollars``; each character outside ASCII ``A-z`` (a range that also holds
    ``[ \\ ] ^ _`` and the backtick), ``0-9`` and white space becomes one space; then lower case.
    No trimming and no collapsing of spaces, so positions in the result stay comparable.
    """
    return F.lower(F.regexp_replace(F.replace(c, F.lit("$"), F.lit("dollars")), r"[^A-z0-9\s]", " "))


def strip_spaces(c: Column) -> Column:
    """Trim ordinary, non-breaking and ideographic spaces from both ends."""
    return F.regexp_replace(c, rf"^{_SPACES}+|{_SPACES}+$", "")


def make_code(c: Column, prefix: str = "") -> Column:
    """Stable upper-case code from a name: cut before the first ``(``, trim, upper-case,
    runs of white space to ``_``, then prefix."""
    head = F.substring_index(c, "(", 1)
    body = F.regexp_replace(F.upper(F.trim(head)), r"\s+", "_")
    return F.concat(F.lit(prefix), body) if prefix else body


def clean_label(c: Column, case: str | None = None) -> Column:
    """Strip spaces (non-breaking too) and a leading dash; ``case`` is ``upper`` or ``title``
    (every letter run capitalised, so ``dan-field`` gives ``Dan-Field``)."""
    t = F.regexp_replace(strip_spaces(c), r"^[-–]+\s*", "")
    if case == "upper":
        return F.upper(t)
    if case == "title":
        return F.regexp_replace(F.initcap(F.regexp_replace(t, r"([^A-Za-z])", "$1 ")), r"([^A-Za-z]) ", "$1")
    return t


def extract_parts(c: Column, pattern: str, group: int = 1) -> Column:
    """Text matched by a regex group (in brackets, between words, a suffix); null when absent."""
    v = F.regexp_extract(c, pattern, group)
    return F.when(v != "", v)


def split_pair(c: Column, sep: str = "-") -> Column:
    """``company-site`` or ``a->b->c`` splits: the parts as an array."""
    return F.split(c, sep)


def pad_code(c: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` without ever cutting a longer value (plain ``lpad`` cuts)."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))
