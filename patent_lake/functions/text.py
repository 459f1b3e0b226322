"""Text splitting with Unicode white space (U+3000 ideographic space included).

Spark's ``trim`` removes only ASCII spaces; these helpers use the Unicode
``White_Space`` property through Java regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
_EDGE_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def split_trimmed(c: Column | str, sep: str = ";") -> Column:
    """Split on a literal separator, trim each item and drop empty items.
    NULL input gives NULL."""
    parts = F.split(_col(c), _quote(sep))
    return F.filter(F.transform(parts, trim_space), lambda x: x != "")


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order; never empty
    tokens. NULL input gives NULL."""
    return F.filter(F.split(_col(c), f"{WHITE_SPACE}+"), lambda x: x != "")


def _quote(sep: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
