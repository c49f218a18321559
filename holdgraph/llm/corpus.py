"""Parquet table access and job configuration for the text corpus."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.llm.minhash import MinHash
from holdgraph.llm.urls import ALLOW, BLOCK, UrlRule

NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=4)
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer file path under ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(fold_index: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to the given fold (0-4).

    Fold assignment is deterministic. A null ``doc_id`` matches no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold_index)
