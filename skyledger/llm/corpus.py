"""Corpus table schemas and column expressions shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
ROW_KEY = ("id_key", "text_key")
MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE}+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. True for a null `doc_id`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 1,
        F.lit(True),
    )


def row_key() -> list[Column]:
    """Return the composite `ROW_KEY` columns: non-null, ordered like `doc_id`, and equal only for duplicate rows."""
    return [
        F.coalesce("doc_id", F.lit(MAX_DOC_ID)).alias("id_key"),
        F.xxhash64(F.col("doc_id").isNull(), null_to_empty("text")).alias("text_key"),
    ]
