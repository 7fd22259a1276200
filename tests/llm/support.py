"""Shared data and helpers for the corpus tests. All texts, names and numbers in these tests are synthetic."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score spans ids length digest key whole row rank found measures tie set_id piece offset features".split()
_FRAGMENTS = [
    *"ab Z.,!'\"\n\r\t\x0b\x0c\x1c\0\x85\xa0\u2003\u3000éßΣİя世🔧1\u0301▁",
    "  ",
    " the",
    "'s",
    "\n\n",
    "ing",
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' own."""
    return (
        table(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as dictionaries, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_training_data_dir() -> str:
    """Return a data directory with enough labelled documents for training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def generate_prose(seed: int, word_count: int) -> str:
    """Generate random, mostly unique words, with a stop word in every fourth position."""
    rng = random.Random(seed)
    words = ("".join(rng.choices("bcdfglmnprstaeiou", k=6)) for _ in range(word_count))
    return " ".join(word if pos % 4 < 3 else "the" for pos, word in enumerate(words))


def generate_edge_case_texts(count: int, max_fragments: int = 24) -> list[str]:
    """Generate random strings that mix whitespace, control characters, accents and non-BMP characters."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null IDs and texts, empty and very long texts, a duplicate row and an ID with two texts."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, generate_prose(4, 60_000)),
        (5, "x" * 20_000),
        (None, "no id"),
    ]
    return [
        *rows,
        (6, "said twice"),
        (6, "said twice"),
        (7, "one text"),
        (7, "another text"),
        (None, None),
    ]


def checksum(ids: list[int]) -> int:
    """Compute the CRC-32 of the IDs encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.array(ids, "<u4").tobytes())
