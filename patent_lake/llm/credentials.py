"""Secret scans that link the parts of one credential.

Some strings are secrets by their looks. Others, like a bare 40-character key,
a user name or the address of a service, only matter next to each other: such a
weak candidate is reported if the parts that complete it stand within ``SCOPE``
characters in the same text. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patent_lake.llm.tables import id_back, id_or_last, keyed, text_key, text_or_empty

SCOPE = 300
MASK = "[removed]"

# Certain by themselves: kind, pattern, the group whose length counts, and its least length.
BASE = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Weak candidates, and the part of a credential that each kind can be.
WEAK = (
    ("user", r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""),
    ("key", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    ("endpoint", r"""(?<![A-Za-z])(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+"""),
)
KINDS = [kind for kind, *_ in (*BASE, *WEAK)]
PART_OF = {"assign": "secret", "access": "identifier", "hex": "secret", "user": "identifier", "key": "secret",
           "endpoint": "endpoint"}


def matches(kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All matches in ``text``, each with the number of characters between it
    and the match before, its length, and whether it counts."""
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    found = F.transform(F.arrays_zip(F.split("text", pattern).alias("gap"), whole.alias("match"), counted.alias("value")),
                        lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.length(m["gap"]).alias("gap"),
                                           F.length(m["match"]).alias("length"),
                                           (F.length(m["value"]) >= least).alias("counts")))
    return F.when(F.col("text").rlike(pattern), found)


def spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the
    text) and ``found``, its secrets by place: ``start``, ``kind`` (a number in
    ``KINDS``) and ``end``.
    Places count characters from 0; the end is exclusive.

    A NULL or empty text has none. Rows may share a ``doc_id``.
    """
    texts = docs.select(id_or_last(), text_or_empty()).withColumn("row", F.monotonically_increasing_id())
    all_kinds = [matches(*k) for k in (*BASE, *WEAK)]
    empty = F.array().cast("array<struct<kind:int,gap:int,length:int,counts:boolean>>")
    rows = (texts.select("row", "doc_id", text_key(),
                         F.concat(*(F.coalesce(k, empty) for k in all_kinds)).alias("found"))
            .select("row", "doc_id", "text_key", F.posexplode_outer("found").alias("nth", "m"))
            .select("row", "doc_id", "text_key", "nth", "m.*"))
    # Gaps and lengths up to a match add up to its place.
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    rows = (rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
            .withColumn("start", F.col("end") - F.col("length"))
            .withColumn("counts", F.coalesce("counts", F.lit(False))))
    # The interval join: which parts start within the scope around each span.
    scope = Window.partitionBy("row").orderBy("start").rangeBetween(-SCOPE, SCOPE)

    def near(part: str) -> Column:
        kinds = [KINDS.index(k) for k in KINDS if PART_OF[k] == part]
        return F.coalesce(F.max(F.col("counts") & F.col("kind").isin(kinds)).over(scope), F.lit(False))

    rows = rows.select("*", *(near(p).alias(p) for p in ("identifier", "secret", "endpoint")))
    complete = {"user": F.col("secret"), "key": F.col("identifier"), "endpoint": F.col("identifier") & F.col("secret")}
    reported = F.col("counts") & F.coalesce(F.col("kind") < len(BASE), F.lit(False))
    for kind, parts in complete.items():
        reported = reported | (F.col("counts") & (F.col("kind") == KINDS.index(kind)) & parts)
    span = F.when(reported, F.struct("start", "kind", "end"))
    return (rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text_key").alias("text_key"),
                                    F.array_sort(F.collect_list(span)).alias("found"))
            .select(id_back(), "text_key", "found"))


def written(found: str, kinds: int) -> Column:
    """The spans of the first ``kinds`` kinds as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.filter(found, lambda s: s["kind"] < kinds), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``MASK``. All rows and
    columns stay; ``n_chars``, where there is one, follows the new text."""
    found = (spans(docs).filter(F.size("found") > 0).groupBy(id_or_last(), "text_key")
             .agg(F.first("found").alias("found")))
    # Overlapping secrets are one; then the text between them stays.
    runs = F.aggregate("found", F.array().cast("array<struct<start:int,end:int>>"), lambda runs, s: F.when(
        (F.size(runs) > 0) & (s["start"] <= F.coalesce(F.try_element_at(runs, F.lit(-1))["end"], F.lit(-1))),
        F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(runs, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(runs, F.lit(-1))["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(runs, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))))
    kept = F.transform("runs", lambda run, i: F.substring(
        "row.text", F.coalesce(F.get("runs", i - 1)["end"], F.lit(0)) + 1,
        run["start"] - F.coalesce(F.get("runs", i - 1)["end"], F.lit(0))))
    rest = F.substring("row.text", F.element_at("runs", -1)["end"] + 1, F.length("row.text"))
    joined = keyed(docs).join(found, ["doc_id", "text_key"], "left")
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(F.array_join(F.concat(kept, F.array(rest)), MASK))
    out = joined.withColumn("runs", runs).select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
