"""Helpers for building synthetic test documents."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logcellar.frames import create_local_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns, and one needing quoting."""
    return df.select("*", *(lit("mine").alias(name) for name in ("row", "a.b", *names)))


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
