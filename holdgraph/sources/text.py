"""Read, write and append plain text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.sources.folders import Folder


@dataclass(frozen=True)
class TextFiles:
    """A text file, directory or glob pattern, with its read options.

    ``line_sep`` is the exact line ending; ``None`` accepts LF, CR and CRLF.
    ``partitions`` repartitions the input to parallelize non-splittable files, such as gzip.
    """

    path: str
    line_sep: str | None = None
    partitions: int | None = None


TextSource = str | TextFiles


def as_text_files(source: TextSource) -> TextFiles:
    """Wrap a plain path in :class:`TextFiles`; return an existing instance unchanged."""
    return source if isinstance(source, TextFiles) else TextFiles(str(source))


def read_lines(spark: SparkSession, source: TextSource) -> DataFrame:
    """Read text as (line_id, line).

    ``line_id`` is a struct that identifies a line's position and sorts in read order: by path
    length, so that numbered files sort numerically, then by path and position within the file.
    """
    files = as_text_files(source)
    path = F.col("_metadata.file_path")
    line_id = F.struct(
        F.length(path).alias("path_length"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = spark.read.text(
        files.path, lineSep=files.line_sep, recursiveFileLookup=True
    ).select(line_id.alias("line_id"), F.col("value").alias("line"))
    return lines.repartition(files.partitions) if files.partitions else lines


def write_lines(lines: DataFrame, path: str) -> TextFiles:
    """Write the ``line`` column to a new directory and return a source that round-trips it."""
    lines.select("line").write.text(path, lineSep="\n")
    return TextFiles(path, line_sep="\n")


def append_lines(lines: DataFrame, path: str, batch: str) -> None:
    """Append the ``line`` column to a directory of text files. Idempotent per ``batch`` name.

    All of the batch's files are published as the subdirectory ``batch=NAME`` in one atomic rename.
    """
    batch_dir = Folder(lines.sparkSession, path) / f"batch={batch}"
    if not batch_dir.exists():
        with batch_dir.publishing() as staging_dir:
            write_lines(lines, staging_dir.path)
