"""Typed tables derived from schemaless documents.

Feeds add members without notice. Here each feed's schema comes from all of its
documents, so every member becomes a typed column, known to this library or not.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_lake.functions import json as J
from patent_lake.sinks.store import Store
from patent_lake.sources.tables import Tables

SCHEMA_TABLE = "typed_documents_schema"
PLAIN_TYPES = {"boolean": T.BooleanType(), "long": T.LongType(), "double": T.DoubleType()}


def typed_table(task_name: str) -> str:
    return f"typed_documents/{task_name}"


def kind(value) -> str:
    """The type of a parsed JSON value; whole numbers beyond 64 bits are double."""
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "long" if -2**63 <= value < 2**63 else "double"
    return {float: "double", str: "string", dict: "struct", list: "list"}.get(type(value), "void")


def kinds_by_path(doc: str) -> dict[str, set[str]]:
    """The types found at every path of a JSON object."""
    found = defaultdict(set)
    rest = [("", json.loads(doc))]
    while rest:
        path, value = rest.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
        else:
            below = [(f"{path}[]", element) for element in value]
        for inner, member in below:
            found[inner].add(kind(member))
        rest += [(inner, member) for inner, member in below if isinstance(member, (dict, list))]
    return found


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, feed and path: the types found, and the documents with a value."""
    for batch in batches:
        kinds, documents = defaultdict(set), defaultdict(int)
        for task_name, doc in zip(*(column.to_pylist() for column in batch.columns)):
            for path, found in kinds_by_path(doc).items():
                kinds[task_name, path] |= found
                documents[task_name, path] += found != {"void"}
        yield pa.RecordBatch.from_pydict({
            "task_name": pa.array([task for task, _ in kinds], pa.string()),
            "path": pa.array([path for _, path in kinds], pa.string()),
            "kinds": pa.array([sorted(k) for k in kinds.values()], pa.list_(pa.string())),
            "documents": pa.array([documents[key] for key in kinds], pa.int64())})


def derive_schema(docs: DataFrame) -> DataFrame:
    """One row per ``task_name`` and path of its JSON documents ``doc``, with the
    type that holds all values there and the number of documents with one."""
    paths = docs.select("task_name", "doc").mapInArrow(
        count_paths, "task_name string, path string, kinds array<string>, documents bigint")
    merged = paths.groupBy("task_name", "path").agg(
        F.array_except(F.flatten(F.collect_set("kinds")), F.array(F.lit("void"))).alias("kinds"),
        F.sum("documents").alias("documents"))
    only_numbers = F.size(F.array_except("kinds", F.array(F.lit("long"), F.lit("double")))) == 0
    merged_type = (F.when(F.size("kinds") == 0, "void").when(F.size("kinds") == 1, F.col("kinds")[0])
                   .when(only_numbers, "double").otherwise("string"))
    return merged.select("task_name", "path", merged_type.alias("type"), "documents")


def row_type(types: dict[str, str]) -> T.StructType:
    """The Spark type of documents with these paths. Text also holds what Parquet
    has no type for: values that are always null, and objects without members."""
    members = defaultdict(list)
    for path in sorted(types):
        if not path.endswith("[]"):
            parent, _, name = path.rpartition(".")
            members[parent].append((name, path))

    def struct(parent: str) -> T.StructType:
        return T.StructType([T.StructField(name, column(path)) for name, path in members[parent]])

    def column(path: str) -> T.DataType:
        found = types.get(path)
        if found == "struct" and members[path]:
            return struct(path)
        if found == "list":
            return T.ArrayType(column(f"{path}[]"))
        return PLAIN_TYPES.get(found, T.StringType())

    return struct("")


def typed_rows(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """Documents as rows of ``schema``; the top-level ``_id`` is named ``id``,
    unless the documents have an ``id`` as well."""
    rows = docs.select(F.from_json("doc", schema).alias("row")).select("row.*")
    return rows if "id" in schema.names else rows.withColumnRenamed("_id", "id")


def store_typed(store: Store, docs: DataFrame) -> DataFrame:
    """Store each feed's documents as a typed table; returns the derived schema.

    Only the schema comes to the driver: a row per feed and member."""
    store.write_snapshot(derive_schema(docs), SCHEMA_TABLE)
    schema = store.read_snapshot(SCHEMA_TABLE)
    feeds = defaultdict(dict)
    for row in schema.collect():
        feeds[row.task_name][row.path] = row.type
    for task_name, types in feeds.items():
        store.write_snapshot(typed_rows(docs.filter(F.col("task_name") == task_name), row_type(types)), typed_table(task_name))
    return schema


def typed_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each feed's schema from its landed documents and store them as typed rows."""
    root = Store.for_session(spark, tables_dir).root
    # Members may differ only in case; a session of its own keeps them apart.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    docs = Tables(exact, tables_dir).patent_docs.filter(J.is_object(J.parse("doc")))
    store_typed(Store(exact, root), docs)
    return Store(spark, root).read_snapshot(SCHEMA_TABLE)
