"""Remove boilerplate lines duplicated across documents, such as menus, footers and licence notices.

Only hashes and positions are shuffled to find duplicates. The texts are then read a second time
and rebuilt from the remaining lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    wrap_with_document_key,
    empty_if_null,
    unwrap_with_text,
)
from holdgraph.plans.lookups import join_sparse, join_stage
from holdgraph.plans.stages import Stage, stage

# Use two hashes per line, since a single 64-bit hash would collide on a large corpus.
_HASH_COLUMNS = ["line_hash", "line_check"]


@dataclass(frozen=True)
class LineDeduplicator:
    """Drops lines of at least ``min_length`` code points found in ``min_documents`` or more docs.

    Lines are compared after trimming whitespace and lowercasing A-Z. The largest ``doc_id``
    containing a line keeps all its occurrences, so no content is lost from the corpus.

    A null or empty text counts as one empty line. Every row gets a result, but rows with the same
    ``doc_id`` count as one document. Rows with a null id are not counted and never keep a line
    identified as a duplicate.
    """

    min_documents: int = 3
    min_length: int = 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_lines, n_dropped, text), where text contains the retained lines."""
        return self._reassembled(docs.select("doc_id", "text")).select(
            "row.doc_id",
            F.size("lines").cast("bigint").alias("n_lines"),
            F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
            F.coalesce("shortened", empty_if_null("row.text")).alias("text"),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines, keeping all rows and columns. Null texts stay null."""
        return unwrap_with_text(self._reassembled(docs), F.col("shortened"))

    def _reassembled(self, docs: DataFrame) -> DataFrame:
        rows = join_sparse(
            wrap_with_document_key(docs), self._dropped_positions(docs), "document"
        )
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        text = F.array_join(
            F.transform(retained_positions, lambda pos: F.col("lines")[pos]), "\n"
        )
        rows = rows.withColumn("lines", F.split(empty_if_null("row.text"), "\n"))
        return rows.withColumn("shortened", text)

    def _dropped_positions(self, docs: DataFrame) -> Stage:
        """Return (document, dropped) with the line positions to drop from affected documents."""
        hashes = F.xxhash64("key"), F.xxhash64(F.lit(1), "key")
        lines = stage(
            docs.select(
                document_key(), F.split(empty_if_null("text"), "\n").alias("lines")
            )
            .select("document", F.posexplode_outer("lines").alias("position", "line"))
            .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
            .where(F.length("line") >= self.min_length)
            .withColumn("key", ascii_lower(F.col("line")))
            .withColumns(dict(zip(_HASH_COLUMNS, hashes, strict=True)))
            .drop("line", "key")
        )
        duplicate_lines = stage(
            lines.rows.groupBy(*_HASH_COLUMNS)
            .agg(
                F.count_distinct("document.doc_id").alias("n_documents"),
                F.max("document.doc_id").alias("keeper"),
            )
            .where(F.col("n_documents") >= self.min_documents)
            .drop("n_documents")
        )
        dropped = stage(
            join_stage(lines.rows, duplicate_lines, _HASH_COLUMNS)
            .where(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("document")
            .agg(F.collect_set("position").alias("dropped"))
        )
        lines.release()
        duplicate_lines.release()
        return dropped
