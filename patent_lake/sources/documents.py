"""Reading landed documents with a declared schema.

Documents are stored as JSON text beside their landing columns. Reading
them declares the fields wanted (``_id`` becomes ``id`` at every level);
absent fields are NULL and unknown ones are ignored, so the same collection
serves readers with different needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_lake.feeds import ODS_COLUMNS
from patent_lake.functions import json as J


def documents_to_rows(docs: DataFrame, schema: T.StructType, doc_col: str = "doc") -> DataFrame:
    """Documents to typed rows of ``schema`` (landing columns kept)."""
    keep = [c for c in docs.columns if c != doc_col]
    parsed = docs.select(*keep, J.from_document(doc_col, schema).alias("_row"))
    return parsed.select(*keep, *[F.col("_row").getField(f.name).alias(f.name) for f in schema.fields])


def read_documents(spark: SparkSession, path: str, schema: T.StructType, doc_col: str = "doc") -> DataFrame:
    """A Parquet document collection read into ``schema``."""
    return documents_to_rows(spark.read.parquet(path), schema, doc_col)


def warehouse_schema() -> T.StructType:
    """The document view of the warehouse: ``id`` then the seventy text columns."""
    return T.StructType([T.StructField("id", T.StringType())] +
                        [T.StructField(c, T.StringType()) for c in ODS_COLUMNS])


def extract_fields(df: DataFrame, doc_col: str, fields: list[str]) -> list[Column]:
    """Columns reading top-level fields of a JSON text column as text, each
    document parsed once for all of them."""
    obj = J.as_object(J.parse(doc_col))
    return [J.member_text(obj, f).alias(f) for f in fields]
