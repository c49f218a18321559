"""Readers for the space-delimited vertex, edge and target files used by graph searches."""

from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.functions.parsing import (
    evaluate_once,
    integer,
    scientific_decimal,
    split_fields,
)
from holdgraph.sources.screening import (
    valid_rows,
    rejected_lines,
    require_no_rejects,
    validate_rows,
)
from holdgraph.sources.text import TextFiles, TextSource, as_text_files, read_lines

Layout = Mapping[str, str]
# Start vertices of a search: a single id, an iterable of ids, or a file of ids.
Targets = int | Iterable[int] | TextSource

VERTEX: Layout = {"id": "bigint", "vtype": "int"}
WEIGHTED_EDGE: Layout = {"src": "bigint", "dst": "bigint", "share": "double"}
TYPED_EDGE: Layout = {"src": "bigint", "dst": "bigint", "rel": "int"}
TARGET: Layout = {"id": "bigint"}

LAYOUTS: Mapping[str, Layout] = {
    "holder_vertices": VERTEX,
    "holder_edges": WEIGHTED_EDGE,
    "holder_targets": TARGET,
    "group_vertices": VERTEX,
    "group_edges": TYPED_EDGE,
    "group_targets": TARGET,
}


def _field(position: int, data_type: str) -> Column:
    text = F.get("fields", position)
    return (
        scientific_decimal(text) if data_type == "double" else integer(text, data_type)
    )


def _any_null(column_names: list[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in column_names))


def validate_graph_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into the layout's typed columns and flag malformed lines with a ``reason``.

    Every single space is a delimiter; extra trailing fields are ignored.
    """
    split_df = lines.withColumn("fields", split_fields(F.col("line"), " "))
    typed_cols = {
        name: _field(position, layout[name]) for position, name in enumerate(layout)
    }
    return validate_rows(
        split_df.select(
            *lines.columns, evaluate_once(n_fields=F.size("fields"), **typed_cols)
        ),
        blank=F.col("line") == "",
        too_few_fields=F.col("n_fields") < len(layout),
        bad_id=_any_null([name for name in layout if layout[name] == "bigint"]),
        bad_value=_any_null(list(layout)),
    ).drop("n_fields")


def parse_valid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into a typed DataFrame, dropping those that do not match the layout."""
    return valid_rows(validate_graph_lines(lines, layout)).select(*layout)


def read_graph_file(
    spark: SparkSession, source: TextSource, layout: Layout, strict: bool = False
) -> DataFrame:
    """Read a graph file as a typed DataFrame. Skip malformed lines, or raise if ``strict``."""
    lines = read_lines(spark, source)
    if strict:
        require_no_rejects(validate_graph_lines(lines, layout))
    return parse_valid_lines(lines, layout)


def as_graph_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row as one ``line`` of space-delimited fields."""
    fields = (F.col(name).cast("string") for name in rows.columns)
    return rows.select(F.concat_ws(" ", *fields).alias("line"))


def id_table(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    """Create a DataFrame with a single ``id`` column from literal ids."""
    id_array = F.lit(list(ids)).cast("array<bigint>")
    return spark.range(0, 1, numPartitions=1).select(F.explode(id_array).alias("id"))


def read_targets(spark: SparkSession, targets: Targets) -> DataFrame:
    """Return the distinct ``id`` values from a single id, an iterable or a file."""
    if isinstance(targets, str | PathLike | TextFiles):
        return read_graph_file(spark, targets, TARGET).distinct()
    return id_table(spark, [targets] if isinstance(targets, int) else set(targets))


class GraphFiles:
    """The text inputs of a graph search: a vertex file, an edge file and the start vertex ids.

    ``targets`` accepts a single id, an iterable of ids or a file of ids. The ``vertices``,
    ``edges`` and deduplicated ``targets`` attributes hold the valid rows; ``sources`` lists the
    inputs they were read from.
    """

    def __init__(
        self,
        spark: SparkSession,
        vertices: TextSource,
        edges: TextSource,
        edge_layout: Layout,
        targets: Targets = (),
    ):
        self._spark = spark
        self._screened: dict[str, DataFrame] = {}
        self.sources: list[TextFiles | list[int]] = []
        self.vertices = self._read("vertices", vertices, VERTEX)
        self.edges = self._read("edges", edges, edge_layout)
        if isinstance(targets, str | PathLike | TextFiles):
            self.targets = self._read("targets", targets, TARGET).distinct()
        else:
            ids = [targets] if isinstance(targets, int) else sorted(set(targets))
            self.sources.append(ids)
            self.targets = id_table(spark, ids)

    def _read(self, name: str, source: TextSource, layout: Layout) -> DataFrame:
        self.sources.append(as_text_files(source))
        self._screened[name] = validate_graph_lines(
            read_lines(self._spark, source), layout
        )
        return valid_rows(self._screened[name]).select(*layout)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from all input files."""
        return rejected_lines(**self._screened)
