"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import PackedStrings
from tests.support import get_data_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "Two  Words",
    " leading and trailing ",
    "tab\tand\r\nline ends\n\nand\x00a null byte",
    "no\xa0break spaces\x1fand\x85others stay in their word",
    "Ünïcödé İSTANBUL ẞ «quoted» “too” 汉字没有空格 🙂🙃 𝔘𝔫𝔨𝔫𝔬𝔴𝔫",
    " " * 40 + "indented" + "=" * 70,
    "a" * 700,
]

# Column names that operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row _salt address band before bundle cell cohort component_id content copies count digest document fingerprint
    has_text kept measured n_bytes n_tokens origin original page payload removed round_trip seat shard signatures size
    term token_ids toxic toxicity with.dot
""".split()


def generate_prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "vé", "ri", "do", "pu"]

    def generate_word() -> str:
        word = "".join(
            syllables[int(digit)] for digit in str(int(vocab_size ** rng.random()) + 10)
        )
        return word + rng.choices(["", ",", ".", ".\n"], [40, 2, 3, 1])[0]

    return " ".join(generate_word() for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def strings(texts: Iterable[str | bytes | None]) -> PackedStrings:
    """Convert texts to the ``PackedStrings`` representation used inside Spark tasks."""
    return PackedStrings.of(pa.array(list(texts), pa.binary()))


def load_corpus_texts(scale_factor: str = "sf0.001") -> list[str]:
    """Load the texts of the prepared corpus at the given scale factor."""
    return pq.read_table(f"{get_data_folder(scale_factor)}/documents.parquet")[
        "text"
    ].to_pylist()
