"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenises each partition and records each document's offset within it. Prefix sums
of the partition totals then give each document an offset in one global token stream, and the
second pass splits it at every multiple of the sequence length. No tokens are shuffled, and only
the last sequence can be short. The first pass is materialized, so task retries cannot change
offsets that other tasks depend on.
"""

from collections.abc import Iterator
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdgraph.llm.arrays import lengths_to_offsets
from holdgraph.llm.columns import empty_if_null
from holdgraph.llm.texts import chunks, map_batches
from holdgraph.llm.tokens import ID, Encoder
from holdgraph.plans.lookups import join_stage
from holdgraph.plans.stages import materialize, stage

_TOKENISED_SCHEMA = "doc_id bigint, ids binary, doc_tokens bigint, place_in_part bigint"
_ENCODE_BYTES = 4 * 2**20


def _id_bytes(token_id: int) -> bytes:
    return np.array(token_id, ID).tobytes()


def _tokenise(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, next_offset = None, 0
    for chunk in chunks(batches, _ENCODE_BYTES):
        encoder = encoder or Encoder(definition)
        ids = pc.binary_join_element_wise(
            encoder.encode(chunk["text"]), _id_bytes(end_id), b""
        )
        offsets = next_offset + lengths_to_offsets(
            pc.binary_length(ids).to_numpy() // ID.itemsize
        )
        next_offset = offsets[-1]
        columns = [chunk["doc_id"], ids, np.diff(offsets), offsets[:-1]]
        yield pa.record_batch(columns, ["doc_id", "ids", "doc_tokens", "place_in_part"])


def pack_documents(
    docs: DataFrame, tokenizer_file: str | PathLike, end_id: int, length: int = 2048
) -> DataFrame:
    """Split documents into segments: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Each document is tokenised and terminated with ``end_id``. A segment holds the document's tokens
    from ``start`` as little-endian 32-bit ``ids``, and begins at ``offset`` in its sequence.

    Documents are concatenated in partition order, then row order. A null or empty text produces
    only ``end_id``, and a long text spans as many sequences as needed. Every row is packed,
    including duplicates and rows with a null ``doc_id``.
    """
    tokenise = partial(_tokenise, Path(tokenizer_file).read_text("utf-8"), end_id)
    tokenised = materialize(
        docs.select(F.col("doc_id").cast("bigint"), empty_if_null("text").alias("text"))
        .transform(map_batches, tokenise, _TOKENISED_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )
    # This unpartitioned window only processes one row per input partition.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = stage(
        tokenised.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .select(
            "part",
            F.zeroifnull(F.sum("total").over(preceding_window)).alias("part_start"),
        )
    )

    def get_sequence_id(token_offset: Column) -> Column:
        return F.call_function("div", token_offset, F.lit(length))

    doc_start = F.col("part_start") + F.col("place_in_part")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_start = F.col("sequence_id") * length
    start = F.greatest(doc_start, sequence_start)
    end = F.least(doc_end, sequence_start + length)
    ids = F.substr(
        "ids", (start - doc_start) * ID.itemsize + 1, (end - start) * ID.itemsize
    )
    sequence_ids = F.sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    return (
        join_stage(tokenised, partition_offsets, "part")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Concatenate segments into (sequence_id, n_tokens, ids, boundaries) for a training loader.

    ``boundaries`` lists (offset, length, doc_id, start) of each segment, for attention masks. A
    short sequence is padded to ``length`` with ``pad_id``, unless its size is a power of two.
    """
    segment_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(ids, padded_length * ID.itemsize, F.lit(_id_bytes(pad_id))).alias(
                "ids"
            ),
            F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def build_packing_manifest(segments: DataFrame) -> DataFrame:
    """Replace each segment's token IDs with a checksum, giving a compact manifest for auditing."""
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
