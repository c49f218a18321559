"""A property graph backed by two DataFrames, and edge-list helpers shared by the algorithms."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import write_tables
from holdgraph.sources.folders import Folder


def typed_edges(edges: DataFrame, relations: Iterable[int] | None = None) -> DataFrame:
    """Return (src, dst, rel) rows with no nulls, optionally filtered to the given relations."""
    valid_edges = edges.select("src", "dst", "rel").where(
        "src IS NOT NULL AND dst IS NOT NULL AND rel IS NOT NULL"
    )
    return (
        valid_edges
        if relations is None
        else valid_edges.where(F.col("rel").isin(list(relations)))
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges whose endpoints differ."""
    return edges.where(F.col("src") != F.col("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def both_ways(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order the endpoints so that ``src < dst``."""
    return drop_self_loops(edges).withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def links(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with ``src < dst``, excluding self-loops."""
    return canonicalize_edges(edges.select("src", "dst")).distinct()


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of each edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return (id, degree), counting both incoming and outgoing edges."""
    return edge_endpoints(edges).groupBy("id").agg(F.count("*").alias("degree"))


def vertex_types(vertices: DataFrame) -> DataFrame:
    """Return one (id, vtype) row per id, keeping the smallest code (enterprise over person)."""
    return (
        vertices.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vtype").alias("vtype"))
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "left", **aliases: str
) -> DataFrame:
    """Join column ``on`` to a lookup table with one row per ``id``.

    Each keyword argument adds a column: ``src_type="vtype"`` selects ``vtype`` as ``src_type``.
    """
    projections = (f"{column} AS {alias}" for alias, column in aliases.items())
    return skew_join(rows, lookup_df.selectExpr(f"id AS {on}", *projections), on, how)


def filter_by_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """Keep rows whose ``on`` value appears in ``ids``, a table with one row per ``id``."""
    return lookup_join(rows, ids, on, "left_semi").selectExpr(*rows.columns)


def with_vertex_type(
    rows: DataFrame,
    vertices: DataFrame,
    unlisted: int,
    on: str = "id",
    output_col: str = "vtype",
) -> DataFrame:
    """Add the vertex type of the id in column ``on``, defaulting to ``unlisted``."""
    return lookup_join(
        rows, vertex_types(vertices), on, **{output_col: "vtype"}
    ).fillna({output_col: unlisted})


def with_vertex_type_for_unique_ids(
    rows: DataFrame, vertices: DataFrame, unlisted: int
) -> DataFrame:
    """Like :func:`with_vertex_type`, but for one row per ``id``, so no skew handling is needed."""
    return rows.join(vertex_types(vertices), "id", "left").fillna({"vtype": unlisted})


def filter_by_vertex_type(
    rows: DataFrame, vertices: DataFrame, vtype: int, on: str
) -> DataFrame:
    """Keep rows whose id in column ``on`` has the given type in ``vertices``."""
    return filter_by_ids(
        rows, vertex_types(vertices).where(F.col("vtype") == vtype), on
    )


@dataclass(frozen=True)
class PropertyGraph:
    """A directed multigraph: one ``vertices`` row per ``id``, and ``edges`` from src to dst."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(
        cls, edges: DataFrame, vertices: DataFrame, unlisted: int
    ) -> "PropertyGraph":
        """Build a graph from the edge endpoints, looking up their types in ``vertices``."""
        return cls(
            with_vertex_type_for_unique_ids(
                edge_endpoints(edges).distinct(), vertices, unlisted
            ),
            edges,
        )

    @classmethod
    def from_lists(cls, vertices: DataFrame, edges: DataFrame) -> "PropertyGraph":
        """Build a graph from all vertices and edge endpoints; unlisted ids get a null type."""
        all_vertices = vertices.unionByName(
            edge_endpoints(edges), allowMissingColumns=True
        )
        return cls(vertex_types(all_vertices), edges)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropertyGraph":
        """Read a complete snapshot written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")
        )

    @classmethod
    def saved(
        cls, folder: Folder, build: Callable[[], "PropertyGraph"]
    ) -> "PropertyGraph":
        """Load the snapshot in ``folder``, building and saving it first if it does not exist."""
        if not folder.exists():
            build().save(folder.path)
        return cls.load(folder.spark, folder.path)

    def save(self, path: str, **extra_tables: DataFrame) -> None:
        """Atomically write a snapshot and any extra tables to a new directory."""
        tables = {"vertices": self.vertices, "edges": self.edges, **extra_tables}
        write_tables(Folder(self.edges.sparkSession, path), tables)

    def cache(self, partitions: int | None = None) -> "PropertyGraph":
        """Cache the graph for repeated searches, optionally repartitioning the edges.

        Partitioning on both endpoints spreads a hub's edges across all partitions.
        """
        edges = (
            self.edges.repartition(partitions, "src", "dst")
            if partitions
            else self.edges
        )
        return PropertyGraph(self.vertices.cache(), edges.cache())

    def counts(self) -> DataFrame:
        """Return a single (n_vertices, n_edges) row."""
        vertex_flags = self.vertices.select(F.lit(True).alias("is_vertex"))
        return vertex_flags.union(self.edges.select(F.lit(False))).agg(
            F.count_if("is_vertex").alias("n_vertices"),
            F.count_if(~F.col("is_vertex")).alias("n_edges"),
        )

    def triplets(self, unlisted: int | None = None) -> DataFrame:
        """Return every edge with ``src_type`` and ``dst_type``, defaulting to ``unlisted``."""
        typed = lookup_join(self.edges, self.vertices, "src", src_type="vtype")
        typed = lookup_join(typed, self.vertices, "dst", dst_type="vtype")
        return typed.select(
            "src",
            F.coalesce("src_type", F.lit(unlisted)).alias("src_type"),
            "dst",
            F.coalesce("dst_type", F.lit(unlisted)).alias("dst_type"),
            *self.edges.drop("src", "dst").columns,
        )

    def subgraph(
        self, vertices: Column | None = None, edges: Column | None = None
    ) -> "PropertyGraph":
        """Filter by the ``vertices`` and ``edges`` predicates, dropping any dangling edges."""
        filtered_vertices = (
            self.vertices if vertices is None else self.vertices.where(vertices)
        )
        candidates = self.edges if edges is None else self.edges.where(edges)
        return PropertyGraph(
            filtered_vertices,
            filter_by_ids(
                filter_by_ids(candidates, filtered_vertices, "src"),
                filtered_vertices,
                "dst",
            ),
        )


def elements(vertices: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Union vertices (id, vtype) and edges (src, dst, attr) as (element, id, dst, value_col)."""
    vertex_rows = vertices.select(F.lit("vertex"), "id", F.lit(None), "vtype")
    return vertex_rows.union(edges.select(F.lit("edge"), "*")).toDF(
        "element", "id", "dst", value_col
    )
