"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import re
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "One TWO three",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE}, \N{SHOPPING TROLLEY} 東京　x",
    "a\x00b\x1fc\x7fd\x85e\xa0 f  g\x0bh",
    "it's  they'll\n\n\n  we've ?' <|endoftext|>  <|endoftext|>.",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key _row _found _spans spans score node component component_id size chunk start length piece kind host "
    "path tree edits n_tokens fingerprint shard role toxic"
).split()

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def create_docs_df(spark: SparkSession, rows, *, clashing: bool = False) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        if clashing
        else docs
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the token ids of the full text, encoded directly with the ``tokenizers`` library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
