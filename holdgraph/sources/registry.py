"""Read the registry's Parquet tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDED_FEED_SCHEMA = "line_id bigint, delivered_at timestamp, line string"
VERTEX_SCHEMA = "id bigint, vtype int"

SCHEMAS = {
    "enterprise_feed": LANDED_FEED_SCHEMA,
    "investment_feed": LANDED_FEED_SCHEMA,
    "graph_lines": "line_id bigint, file_name string, line string",
    "holding_vertices": VERTEX_SCHEMA,
    "holding_edges": "src bigint, dst bigint, share double",
    "relation_vertices": VERTEX_SCHEMA,
    "relation_edges": "src bigint, dst bigint, rel int",
    "person_addresses": "person_id bigint, address string",
    "group_parents": "parent_id bigint, desk string",
    "holder_requests": "request_id bigint, company_id bigint, requested_at timestamp",
    "holding_changes": (
        "change_id bigint, src bigint, dst bigint, kind string, share double,"
        " effective_at timestamp, received_at timestamp"
    ),
    "company_reviews": "review_id bigint, company_id bigint, is_shell int, reviewed_at timestamp",
}

BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Registry:
    """A directory of tables, each stored as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table's existing and newly added files as a stream."""
        # The file source requires a directory or a glob, and only a glob can match a single file.
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{self.data_dir}/{name}[.]parquet")
        )
