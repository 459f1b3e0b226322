"""JSON handling on Spark's VARIANT type.

Bodies and documents are parsed once with ``try_parse_json``; unreadable text
(HTML error pages, truncated JSON, duplicate keys) becomes NULL instead of
failing the job. VARIANT keeps long numbers and decimals exactly, so values
read back as text match the source, and documents written with ``to_json``
compare equal to the input as parsed JSON (key order may differ).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain integer text: optional minus sign and digits only.
INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL for NULL or unreadable text."""
    return F.try_parse_json(_col(text))


def as_object(v: Column | str) -> Column:
    """A VARIANT that holds a JSON object as ``MAP<STRING, VARIANT>``, else NULL."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def is_object(v: Column | str) -> Column:
    """True when the VARIANT is a JSON object (false for NULL)."""
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def text_at(v: Column | str, path: str) -> Column:
    """Value at a JSON path as text: strings as is, numbers and booleans as
    written, objects and arrays as JSON; NULL when absent or JSON null."""
    return F.try_variant_get(_col(v), path, "string")


def array_at(v: Column | str, path: str) -> Column:
    """Value at a JSON path as ``ARRAY<VARIANT>`` when it is an array, else NULL."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def member_text(obj: Column | str, name: Column | str) -> Column:
    """Member ``name`` of a ``MAP<STRING, VARIANT>`` object as text, NULL when
    absent. ``name`` may be a column, so each row can read a different field."""
    key = F.lit(name) if isinstance(name, str) else name
    return F.try_variant_get(F.try_element_at(_col(obj), key), "$", "string")


def integer_text(text: Column | str) -> Column:
    """Text holding a plain integer as BIGINT, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def count_value(v: Column | str, path: str) -> Column:
    """A count sent as a JSON string or number: ``""`` means 0, an integer is
    kept, anything else (missing, fractional, words) gives NULL."""
    t = text_at(v, path)
    return F.when(t == "", F.lit(0).cast("bigint")).otherwise(integer_text(t))


def set_member(obj: Column | str, name: str, value: Column) -> Column:
    """Object with member ``name`` replaced by the text ``value`` (added when
    absent), as JSON text. Other members keep their exact values."""
    rest = F.map_filter(_col(obj), lambda k, _v: k != F.lit(name))
    return F.to_json(F.map_concat(rest, F.create_map(F.lit(name), value.cast("variant"))))


# --- rows <-> documents -----------------------------------------------------

def _rename_fields(dt: T.DataType, old: str, new: str) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([
            T.StructField(new if f.name == old else f.name, _rename_fields(f.dataType, old, new),
                          f.nullable, f.metadata)
            for f in dt.fields
        ])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_rename_fields(dt.elementType, old, new), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, _rename_fields(dt.valueType, old, new), dt.valueContainsNull)
    return dt


def document_type(schema: T.StructType) -> T.StructType:
    """Document layout of a row schema: fields named ``id`` become ``_id`` at
    every nesting level. Casting a struct to it renames by position."""
    return _rename_fields(schema, "id", "_id")


def to_document(schema: T.StructType, ignore: frozenset[str] = frozenset()) -> Column:
    """Columns of a row as one JSON document: NULL fields are absent, empty
    strings stay, ``id`` is renamed ``_id`` at every level and top-level
    columns named in ``ignore`` are left out."""
    names = [f.name for f in schema.fields if f.name not in ignore]
    sub = T.StructType([schema[n] for n in names])
    row = F.struct(*[F.col(f"`{n}`") for n in names])
    return F.to_json(row.cast(document_type(sub)), {"ignoreNullFields": "true"})


def from_document(doc: Column | str, schema: T.StructType) -> Column:
    """JSON document to a row struct of ``schema`` (the inverse of
    ``to_document``): ``_id`` fills ``id`` at every level; absent fields are
    NULL. Unreadable documents give NULL."""
    doc_schema = document_type(schema)
    return F.from_json(_col(doc), doc_schema, {"mode": "PERMISSIVE"}).cast(schema)
