"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sé",
    "ta",
    "vo",
    "zu",
    "ña",
    "bri",
    "sto",
    "an",
    "el",
]
COMMON_WORDS = ["the", "of", "and", "a", "in"]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row id_key text_key _salt _position n_words failures kept features score fingerprint component
    bytes start end shard digest length offset rank host path rule payload record_type refers_to item_id findings
    held_out token hashes first count""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences in lines of about forty words."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        is_common = rng.random() < 0.25
        parts.append(
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [33, 3, 3, 1])[0])
    return "".join(parts[:-1]) + "."


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids and texts, empty and very long texts, a duplicate row, and an id with two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "one"),
        (905, "Ünï 😀 x\x00y z"),
        (906, generate_text(906, 40_000)),
        (907, generate_text(907, 90)),
        (907, generate_text(907, 90)),
        (908, generate_text(908, 90)),
        (908, generate_text(909, 90)),
        (None, generate_text(910, 90)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, adding a column for each name that the operators use internally."""
    return with_conflicting_columns(
        create_df_from_tuples(spark, rows, {id_col: pa.int64(), "text": pa.string()})
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    fields = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return with_conflicting_columns(create_df_from_tuples(spark, rows, fields))


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], fields: dict[str, pa.DataType]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *names: str) -> list[tuple]:
    return [tuple(row.values()) for row in records(df.select(*names) if names else df)]


def sample_rows(
    data_dir: str, table_name: str = "documents", *names: str
) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet",
        columns=list(names or ("doc_id", "text")),
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
