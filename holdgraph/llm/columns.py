"""Column expressions and row-wrapping helpers shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def empty_if_null(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``F.lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build the ``document`` join key, which distinguishes texts with duplicate or null ids."""
    return F.struct(
        "doc_id", F.xxhash64(empty_if_null("text")).alias("text_hash")
    ).alias("document")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Return (document, row), nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unwrap_with_text(keyed_docs: DataFrame, text: Column) -> DataFrame:
    """Undo :func:`wrap_with_document_key`, replacing the text wherever ``text`` is not null."""
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    return keyed_docs.select(row.alias("row")).select("row.*")
