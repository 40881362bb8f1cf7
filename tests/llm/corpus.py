"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_RNG = random.Random(0)
WORDS = [
    "".join(_RNG.choices(ascii_lowercase, k=_RNG.randint(2, 11))) for _ in range(5000)
]

# Synthetic tokenization edge cases: no words, unusual whitespace, non-Latin scripts, control chars.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    " leading and trailing \n",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand  double  spaces\n\n\nhere",
    "no break   wide　 space  next\x85 line\x1c \x1f file",
    "ÉCOLE École école İstanbul STRASSE Straße K K",
    "漢字とかな 한국어 😀😀 é \x00 nul",
    "it's we'll 'quoted' I'M 1,000.50 x2 <|endoftext|> a<|endoftext|>b",
]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=count)


def prose(count: int, seed: int) -> str:
    """Generate ``count`` random words, split into sentences and lines of varying length."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [86, 11, 3], k=count)
    return (
        "".join(word + sep for word, sep in zip(words(count, seed), separators)).rstrip(
            " .\n"
        )
        + "."
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", text="string").repartition(3)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
