"""Test helpers and a small edge-case corpus. All of its text is synthetic."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc chosen text_hash words count rank start stop length ids fingerprint component_id kept score spans first"
    " copies block content offset sequence_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "ÀÉÎ İstanbul ΟΔΟΣ e\u0301 ß\u00a0no-break\u2003wide\x85next \x00 nul 😀😀 日本語のテキスト \ufeffmark",
    "12345 !!! ???",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "la " * 300,
    "x" * 30_000,
    "it's <|endoftext|> THEY'LL,\n\n  go.\nOn...  \n",
]


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    vocab_rng = random.Random(alphabet)
    vocab = [
        "".join(vocab_rng.choices(alphabet, k=2 + min(rank // 6, 5)))
        for rank in range(3000)
    ]
    return " ".join(
        random.Random(seed).choices(
            vocab, [1 / (rank + 2) for rank in range(len(vocab))], k=n_words
        )
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and very long texts, duplicate texts, rows and IDs, and null, negative or extreme IDs."""
    duplicate_text = generate_text(1, 120)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(2, 70_000)),
        (21, duplicate_text),
        (22, duplicate_text),
        (22, duplicate_text),
        (23, generate_text(3, 90)),
        (23, generate_text(4, 90)),
        (24, generate_text(5, 60)),
        (24, generate_text(5, 60)),
        (None, duplicate_text),
        (None, generate_text(6, 70)),
        (None, None),
        (-5, generate_text(7, 55)),
        (2**63 - 1, duplicate_text.upper()),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, language) rows and add all ``CLASHING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("x")))
    )


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_row_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect the given columns (all by default) into a multiset of rows for order-independent comparison."""
    return Counter(
        zip(*df.select(*(columns or df.columns)).toArrow().to_pydict().values())
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_library(
    tokenizer_file: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the ``tokenizers`` library and appending ``end_id``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
