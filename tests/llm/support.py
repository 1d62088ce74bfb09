"""Synthetic text generators and in-memory reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "doc",
        "row",
        "size",
        "score",
        "label",
        "sketch",
        "digest",
        "first",
        "lines",
        "words",
        "count",
        "length",
    ),
    *(
        "vector",
        "dim",
        "shard",
        "rank",
        "host",
        "rule",
        "verdict",
        "tokens",
        "_text",
        "text_key",
        "with.dot",
    ),
)


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate synthetic text from random words of three to eight letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Return ``text`` with the words at the given indices replaced."""
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split(" "))
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def fetch(df: DataFrame, key: str = "doc_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key).sort_index()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
