"""Strict integer parsing.

``cast`` and ``try_cast`` accept surrounding white space; a JVM ``parseInt`` does
not. The guard below accepts only an optional sign followed by ASCII digits, and
``try_cast`` then rejects values outside the target range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then one or more ASCII digits, up to the very end of the text.
STRICT_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str, type_name: str = "int") -> Column:
    """The text as an integer of ``type_name``, or NULL when it is not a strict integer."""
    s = _col(c)
    return F.when(s.rlike(STRICT_INTEGER_PATTERN), s.try_cast(type_name))


def is_strict_int(c: Column | str, type_name: str = "int") -> Column:
    """True when the text parses as a strict integer in range; false (never NULL) otherwise."""
    return F.coalesce(strict_int(c, type_name).isNotNull(), F.lit(False))
