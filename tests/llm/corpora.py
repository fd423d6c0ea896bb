"""Small synthetic corpora and helpers for comparing results."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba de ki lo mu ne pa ri so tu vé zü".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "r")]


def prose(rng: random.Random, num_words: int, vocabulary=VOCABULARY) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents(long_doc_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls, empty and long texts, unusual characters, duplicate ids and rows."""
    rng = random.Random(7)
    duplicate_row = (9005, prose(rng, 30))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f\n"),
        (9003, "One"),
        (9004, "ÉCOLE Straße 漢字 😀 it's\x00 a\tB\r\nend. "),
        duplicate_row,
        duplicate_row,
        (9006, prose(rng, 12)),
        (9006, prose(rng, 15)),
        (None, prose(rng, 20)),
        (None, None),
        (-3, prose(rng, long_doc_words)),
    ]


def frame(spark, schema: dict, rows, extra_columns=()) -> DataFrame:
    table = pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
