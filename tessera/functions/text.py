"""String expressions with the splitting and parsing rules of the supported line formats.

Two tokenizers are in use. ``java_split`` behaves like ``String.split`` with a literal separator:
leading and interior empty fields stay, trailing empty fields go, and an empty input is one empty
field. ``tokens`` behaves like a tokenizer over a set of delimiter characters: every empty piece
goes. Both compile to built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: a $ would also match before a final line terminator.
# Characters up to U+0020 count as blanks for trimming, as in Java's String.trim.
_BLANKS = r"[\x00-\x20]"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _self_overlapping(sep: str) -> bool:
    return any(sep[:n] == sep[-n:] for n in range(1, len(sep)))


def java_split(c: Column | str, sep: str) -> Column:
    """Split on the literal ``sep``, dropping trailing empty fields only.

    ``""`` gives ``[""]``; a line made only of separators gives ``[]``. Trailing separators are
    removed before splitting. For a separator made of one repeated character (such as ``::``) the
    removed run must start right after a different character, which keeps the left-to-right
    matching of ``"a:::"`` -> ``["a", ":"]``.
    """
    c = _col(c)
    if not sep:
        raise ValueError("separator must not be empty")
    quoted = re.escape(sep)
    if len(sep) == 1 or not _self_overlapping(sep):
        trailing = rf"(?:{quoted})+\z"
    elif len(set(sep)) == 1:
        trailing = rf"(?<!{re.escape(sep[0])})(?:{quoted})+\z"
    else:
        pieces = F.split(c, quoted, -1)
        keep = F.array_position(F.reverse(F.transform(pieces, lambda p: p != F.lit(""))), True)
        kept = F.when(keep == 0, F.array().cast("array<string>")).otherwise(
            F.slice(pieces, 1, F.size(pieces) - keep + 1)
        )
        return F.when(c == "", F.array(F.lit(""))).otherwise(kept)
    stripped = F.regexp_replace(c, trailing, "")
    none = F.array().cast("array<string>")
    # Few lines end in a separator; only those are searched for trailing ones.
    return F.when(~c.endswith(sep), F.split(c, quoted, -1)).when(stripped == "", none).otherwise(F.split(stripped, quoted, -1))


def tokens(c: Column | str, delimiters: str) -> Column:
    """Split on any of the ``delimiters`` characters and drop every empty piece."""
    cls = "".join(re.escape(ch) for ch in delimiters)
    return F.array_remove(F.split(_col(c), f"[{cls}]+", -1), "")


def java_trim(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (tabs included, unlike ``F.trim``)."""
    return F.regexp_replace(_col(c), rf"^{_BLANKS}+|{_BLANKS}+\z", "")


def strict_long(c: Column | str) -> Column:
    """Base-10 integer as bigint; null when the text is not one or does not fit 64 bits."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """Base-10 integer as int; null when the text is not one or does not fit 32 bits."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """Decimal number (``4``, ``3.5``, ``-1e3``) as double; null for anything else.

    Surrounding blanks are allowed, as for Java's ``Double.parseDouble``. ``NaN``, ``inf`` and
    thousands separators are not numbers here.
    """
    c = java_trim(_col(c))
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def base_name(c: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(_col(c), r"([^/]*)\z", 1)
