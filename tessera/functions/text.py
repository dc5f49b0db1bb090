"""String splitting and trimming with JVM ``String`` semantics.

Spark's ``split`` keeps trailing empty fields; ``String.split`` on the JVM drops
them. Word counts, field counts and the record-parsing fallback all depend on the
JVM behaviour, so it is rebuilt here from native expressions:

* ``""`` splits into one empty field,
* a string made only of separators splits into no fields,
* otherwise trailing separators are removed and the rest is split, keeping
  leading and inner empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the JVM's String.trim removes.
JVM_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

_REGEX_SPECIAL = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(c: Column | str, sep: str) -> Column:
    """Split on a one-character literal separator, dropping trailing empty fields.

    A NULL input gives a NULL array, which ``explode`` turns into no rows.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    s = _col(c)
    stripped = F.rtrim(s, F.lit(sep))
    pattern = "\\" + sep if sep in _REGEX_SPECIAL else sep
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokens(c: Column | str) -> Column:
    """Words of a text line: split on single spaces, JVM style.

    No case folding, trimming or punctuation handling: tabs and newlines stay
    inside words and ``"a  b"`` gives ``a``, ``""``, ``b``.
    """
    return jvm_split(c, " ")


def jvm_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, CR, LF, controls)."""
    return F.btrim(_col(c), F.lit(JVM_TRIM_CHARS))
