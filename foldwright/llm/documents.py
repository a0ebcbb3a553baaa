"""Shared helpers for reading a document's id, text and storage order."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID_EXPR = "CAST(doc_id AS BIGINT)"
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
# Composite join key that distinguishes rows even when ids are null or duplicated.
ROW_KEY_EXPR = (
    f"struct({DOC_ID_EXPR} AS doc_id, xxhash64({DOC_ID_EXPR}, {TEXT_EXPR}) AS row_hash)"
)


def select_id_and_text(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, coercing the text to non-null valid UTF-8."""
    columns = {"doc_id": F.expr(DOC_ID_EXPR), "text": F.expr(TEXT_EXPR), **extra_cols}
    return docs.select([column.alias(name) for name, column in columns.items()])


def get_storage_sort_keys(docs: DataFrame) -> list[Column]:
    """Return sort keys for a Parquet table's write order, or an empty list for other sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
        # Part numbers are only padded to five digits, so sort by file name length first.
        sort_keys = [
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        ]
        docs.select(sort_keys)
    except AnalysisException:
        return []
    return sort_keys
