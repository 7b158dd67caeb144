"""Small synthetic corpora and helpers for tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "sé", "ti", "vo", "zü", "an", "or"]
WORDS = [
    first + second + suffix
    for first in SYLLABLES
    for second in SYLLABLES
    for suffix in ("", "n", "st", "ly")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Tabs\tand\r\nreturns \x0b and\x0cfeeds  ",
    "it's 3.14, isn't it?!  \n  Next\u00a0word\u2003and \u3000more ",
    "日本語の文章です。 Привет, мир! 🙂🙂 ÉCOLE İstanbul",
    "a  <|endoftext|> b<|endoftext|>\n <|endoftext|>",
    "nul\x00inside",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "rank",
    "range",
    "weight",
    "bucket",
    "digest",
    "place",
    "group",
    "found",
    "lines",
    "a.b",
]


def generate_text(seed: Hashable, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=num_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` in random order, plus extra columns with conflicting names."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def nulls_first_key(value) -> tuple:
    return (value is not None, value)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
