"""Normalization helpers for matching and labelling manually entered text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical names of the systems that send or store rates, mapped to their aliases.
SYSTEM_ALIASES = {
    "source": ("s", "src", "source"),
    "target": ("t", "tgt", "target"),
    "warehouse": ("w", "wh", "ware", "warehouse"),
}


def match_key(text: Column | str) -> Column:
    """Build a join key that ignores case and trailing spaces, but not accents or leading spaces.

    Greek capital sigma lowercases to one of two forms depending on its position in the word, so
    both are normalized to the same character.
    """
    return F.translate(F.lower(F.rtrim(text)), "ς", "σ")


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, for readers that cannot distinguish the two."""
    return F.nullif(text, F.lit(""))


def canonical_label(
    text: Column | str, aliases: Mapping[str, Sequence[str]] = SYSTEM_ALIASES
) -> Column:
    """Return the first label whose aliases contain the lowercased `text`, or null if none do."""
    lowercased = F.lower(text)
    return F.coalesce(
        *(F.when(lowercased.isin(*names), label) for label, names in aliases.items())
    )
