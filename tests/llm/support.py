"""Synthetic text generation and pure-Python helpers for the brute-force reference implementations."""

import random
import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import get_data_folder

# Names the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "address bigrams bucket copies count draw fields FIELDS_ fingerprint host key lang_pred licences line "
    "lines matches n_lines_removed n_shingles n_words result_key result_values row_key rule score size "
    "title weight weight_sum words"
).split()


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def word_ngrams(words: Sequence[str], n: int) -> list[tuple]:
    """Return all word n-grams. A non-empty input shorter than ``n`` yields one tuple of all its words."""
    return (
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
        if words
        else []
    )


def generate_text(seed: int, n_words: int, syllables: str = "ta ko mi ne ru so") -> str:
    """Generate text from random words of one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' own, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("unrelated") for name in (*CLASHING_NAMES, "a.b")}
    )


def read_stored_rows(
    table_name: str, *columns: str, size: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a test table as row tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{get_data_folder(size)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
