"""Predicates over record keys, as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column

# Whitespace in the Unicode sense (White_Space property), so non-breaking and
# ideographic spaces count as blanks too.
_BLANK = r"(?U)\A\s*\z"
# The all-zero placeholder some offices type when the identity number is unknown.
# \A and \z anchor at the very ends: Java's $ would also match before a final
# line break, counting "000\n" as a placeholder.
_ZEROS = r"\A0+\z"


def is_blank(col: Column) -> Column:
    """True when the text is empty or made only of Unicode white space."""
    return col.rlike(_BLANK)


def is_zero_placeholder(col: Column) -> Column:
    """True when the text is one or more ASCII zeros and nothing else."""
    return col.rlike(_ZEROS)
