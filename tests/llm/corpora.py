"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "document row lines dropped shortened words start spans pieces kept count score label findings"
    " cluster verdict features sketch part ids"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE école İ ΣΑΣ \u212a \U0001f600 a\u00a0b c\u2028d \x00\x1c\x85",
    "x" * 70_000,
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ke lo mi nu ra se ti vo zu é ña".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int) -> str:
    """Generate random synthetic words; texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a partitioned (doc_id, text) DataFrame with extra columns to expose name collisions."""
    docs = table(spark, DOCS_SCHEMA, rows).repartition(partitions)
    return docs.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def check_passthrough_columns(df: DataFrame) -> DataFrame:
    """Check that a filter preserved the passthrough columns and return (doc_id, text)."""
    assert df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    is_unchanged = F.array(*COLLIDING_COLUMNS) == F.lit(
        ["mine"] * len(COLLIDING_COLUMNS)
    )
    return df.where(is_unchanged).select("doc_id", "text")
