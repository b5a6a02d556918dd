"""Telling rows of a document table apart, whatever their ids hold.

Document ids can be null or repeated. Results that are worked out away from
the rows return to them by (id, digest of the text), which is never null and
equal only for repeated rows; these get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["key_id", "key_text"]


def row_key(doc_id: str | Column = "doc_id", text: str | Column = "text") -> list[Column]:
    """The two key columns, named as in ``ROW_KEY``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return [F.coalesce(doc_id.cast("long"), F.lit(-(2 ** 63))).alias("key_id"), F.xxhash64(text).alias("key_text")]


def packed_rows(docs: DataFrame) -> DataFrame:
    """Each row whole in a struct ``row``, beside its key, so that no column name can clash."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return packed.select("row", *row_key(F.col("row.doc_id"), F.col("row.text")))
