"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "One two",
    "12 345 !?",
    "\x00 nul \x00",
    "ÉTÉ été é \u0301x no break   wide\u3000space\x85 \x1c",
    "\U0001f600 中文，字 \U00010400\U00010428 ΟΔΟΣ İ",
    "It's  <|endoftext|> they'll\n\n go.,  'd \n",
    "x" * 5000,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, letters: str = "aeioubdfgklmnprst"
) -> str:
    words = (rng.choices(letters, k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, words))


def documents(spark: SparkSession, texts, ids=None, **columns) -> DataFrame:
    """Build a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values are their own names, to test for name collisions."""
    return df.withColumns({name: F.lit(name) for name in names})


def reference_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
