"""Boolean text as legacy systems spell it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings accepted as boolean text, compared after trimming white space and
# lower-casing.
TRUE_WORDS = ("t", "true", "y", "yes", "on", "1")
FALSE_WORDS = ("f", "false", "n", "no", "off", "0")


def _normalised(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def parse_boolean_text(c: Column) -> Column:
    """True or false for a known spelling; NULL for NULL or unknown text."""
    n = _normalised(c)
    return F.when(n.isin(*TRUE_WORDS), F.lit(True)).when(n.isin(*FALSE_WORDS), F.lit(False))


def boolean_text_invalid(c: Column) -> Column:
    """True where non-NULL text is no known boolean spelling."""
    return c.isNotNull() & ~F.coalesce(_normalised(c).isin(*TRUE_WORDS, *FALSE_WORDS), F.lit(False))
