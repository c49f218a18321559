"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, whatever the schema. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.llm import corpus
from holdgraph.llm.contamination import Decontaminator
from holdgraph.llm.lines import LineDeduplicator
from holdgraph.llm.near_duplicates import drop_near_duplicates
from holdgraph.llm.packing import assemble_sequences, pack_documents
from holdgraph.llm.quality_rules import Cascade
from holdgraph.plans.stages import JobFolder, scratch_scope, stage, union_all
from holdgraph.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows failing a quality rule, including null or empty text. Duplicates are treated alike."""
    return Cascade.tuned(docs).keep(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across documents and recompute ``n_chars``. No rows are dropped."""
    cleaned = LineDeduplicator().clean(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near and exact duplicates, keeping the smallest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs, corpus.NEAR_DUPLICATE_MINHASH)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return Decontaminator(corpus.read(spark, sf_dir, "benchmark")).drop_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token ids into sequence segments. A text with no words is one end-of-document token."""
    segments = pack_documents(
        docs, corpus.tokenizer_file(), corpus.END_OF_DOCUMENT, corpus.SEQUENCE_LENGTH
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing the output of each one."""
    docs = corpus.read(spark, sf_dir, "documents")
    previous = None
    for _, apply_stage in STAGES:
        with scratch_scope() as scope:
            staged = scope.keep(stage(apply_stage(spark, docs, sf_dir)))
        if previous:
            previous.release()
        docs, previous = staged.rows, staged
    return docs


def _get_stage_sizes(docs_by_stage: dict[str, DataFrame]) -> DataFrame:
    """Return the corpus size at each stage as (step, stage, n_documents, n_bytes)."""
    return union_all(
        docs.select(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count("*").alias("n_documents"),
            F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
        )
        for step, (name, docs) in enumerate(docs_by_stage.items())
    )


def publish(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but write each stage to ``out_dir`` so an interrupted run can resume.

    Also writes the padded ``sequences`` for a training data loader, and writes and returns the
    corpus ``sizes`` before and after each filter. Fails if ``out_dir`` was initialized with
    different documents, a different benchmark or a different tokenizer.
    """
    docs, benchmark = (
        corpus.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    job = JobFolder(
        spark, out_dir, docs, benchmark, corpus.tokenizer_file().read_bytes()
    )
    tables = {"input": docs}
    for name, apply_stage in STAGES:
        with scratch_scope():
            docs = tables[name] = job.result(
                name, partial(apply_stage, spark, docs, data_dir)
            )
    _, segments = tables.popitem()
    job.table(
        "sequences",
        assemble_sequences(segments, corpus.END_OF_DOCUMENT, corpus.SEQUENCE_LENGTH),
    )
    return job.table("sizes", _get_stage_sizes(tables))


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish training sequences from a corpus and show its size after each filter."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data-dir", required=True, metavar="PATH")
    parser.add_argument("--out-dir", required=True, metavar="PATH")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    publish(spark, options.data_dir, options.out_dir).orderBy("step").show()


if __name__ == "__main__":
    main()
