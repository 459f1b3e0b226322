"""The drone topic search as Spark predicates over any table.

The remote search API evaluates the topic expression; here the same rules run
as column predicates: a term matches a field when it occurs as a substring
after both are lower-cased (Unicode), NULL fields never match, and a
classification code matches a prefix case-insensitively after trimming.

Matching several fields against several terms concatenates the lower-cased
fields once, with a separator no term contains, and scans that text once per
term, instead of lower-casing each field once per term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from patent_lake.functions.text import split_trimmed

# The thirteen drone terms of the topic search, in the order the search
# expression lists them.
DRONE_TERMS = (
    "无人驾驶飞机", "无人机", "unmanned aerial vehicle", "drone", "无人飞机", "UAV",
    "unmanned drone", "不载人飞机", "无人驾驶飞行器", "无人飞行器", "无人直升机", "无人直升飞机",
    "无人飞行系统",
)
# The "unmanned" and "aircraft" term groups: a text matches when it holds a
# term of each group.
UNMANNED_TERMS = ("无人", "不载人")
AIRCRAFT_TERMS = ("飞机", "飞行系统", "飞行器", "直升机", "直升飞机", "航空器", "航空装备")
# IPC class of unmanned aerial vehicles.
DRONE_CLASS_PREFIX = "B64U"
# Searched warehouse fields: titles (Chinese, English, original) and
# abstracts (original, English, Chinese).
TEXT_FIELDS = ("tic", "tie", "tio", "abso", "abse", "absc")

# Joins fields for one scan; no search term contains it.
_FIELD_SEPARATOR = "\u0001"


def _searchable(fields: Sequence[str | Column]) -> Column:
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.lower(F.concat_ws(_FIELD_SEPARATOR, *cols))


def _any_contains(text: Column, terms: Sequence[str]) -> Column:
    cond = F.lit(False)
    for term in terms:
        cond = cond | text.contains(term.lower())
    return F.coalesce(cond, F.lit(False))


def match_any_term(fields: Sequence[str | Column], terms: Sequence[str]) -> Column:
    """True when any term occurs in any of the fields (case-insensitive)."""
    return _any_contains(_searchable(fields), terms)


def match_term_groups(fields: Sequence[str | Column], groups: Sequence[Sequence[str]]) -> Column:
    """True when every group has a term occurring in some field; different
    groups may match different fields."""
    text = _searchable(fields)
    cond = F.lit(True)
    for group in groups:
        cond = cond & _any_contains(text, group)
    return cond


def match_class_prefix(codes: str | Column, prefix: str, sep: str = ";") -> Column:
    """True when some code of the ``sep``-joined list, trimmed of white space,
    starts with ``prefix`` (case-insensitive). NULL or empty lists give false."""
    items = split_trimmed(codes, sep)
    p = prefix.upper()
    return F.coalesce(F.exists(items, lambda c: F.upper(c).startswith(p)), F.lit(False))


@dataclass(frozen=True)
class TopicSpec:
    """A topic search: any term, or one term of each group, in the text
    fields; or a classification prefix."""

    terms: tuple[str, ...] = DRONE_TERMS
    groups: tuple[tuple[str, ...], ...] = (UNMANNED_TERMS, AIRCRAFT_TERMS)
    class_prefix: str | None = DRONE_CLASS_PREFIX
    fields: tuple[str, ...] = TEXT_FIELDS
    class_field: str = "ipc"

    def predicate(self) -> Column:
        text = _searchable(self.fields)
        cond = _any_contains(text, self.terms)
        if self.groups:
            both = F.lit(True)
            for group in self.groups:
                both = both & _any_contains(text, group)
            cond = cond | both
        if self.class_prefix:
            cond = cond | match_class_prefix(self.class_field, self.class_prefix)
        return cond


DRONE_TOPIC = TopicSpec()


def topic_search(df, spec: TopicSpec = DRONE_TOPIC, date_key_col: str | None = None,
                 cursor: str | Column | None = None):
    """Rows matching the topic, and dated on or after ``cursor`` when given
    (inclusive, so a half-fetched day is finished on the next run)."""
    cond = spec.predicate()
    if cursor is not None:
        c = F.lit(cursor) if isinstance(cursor, str) else cursor
        cond = cond & F.coalesce(F.col(date_key_col) >= c, F.lit(False))
    return df.filter(cond)
