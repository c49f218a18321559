"""Incremental loads of the landed feeds (line_id, delivered_at, line) into stored tables.

Each job commits once per delivery, oldest first, so an interruption loses at most one delivery's
work. Each commit also records the processed line ids in a bitmap. If a delivery had only partially
landed, the next run therefore processes only its late-arriving lines.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdgraph.feeds.quality import layout_checks
from holdgraph.functions.text import null_if_empty, text_digest
from holdgraph.functions.times import utc_day
from holdgraph.operators.versions import earliest_rows
from holdgraph.plans.ordered import Ordering
from holdgraph.plans.stages import materialize, scratch_scope, stage, union_all
from holdgraph.sources.feeds import (
    ENTERPRISE_WIDTH,
    INVESTMENT_WIDTH,
    complete_enterprises,
    complete_investments,
    parse_enterprises,
    parse_investments,
)
from holdgraph.sources.registry import LANDED_FEED_SCHEMA
from holdgraph.sources.screening import valid_rows, rejected, validate_rows
from holdgraph.sources.store import Store, Table

# Each row holds the bitmap for a block of 64 line ids.
DELIVERIES = Table(
    "deliveries", "feed string, delivered_at timestamp, block bigint, bits bigint"
)
QUARANTINE = Table("quarantine", f"{LANDED_FEED_SCHEMA}, reason string")
INVESTMENTS = Table(
    "investments",
    "line_id bigint, delivery_date date, company_key string, investor_key string,"
    " is_person boolean, amount double, share double, record_date date,"
    " delivered_at timestamp, digest binary",
    key=("digest",),
    bucket_by="digest",
)
REGISTER = Table(
    "register",
    "company_key string, name string, reg_number string, status string, capital double,"
    " record_date date, first_delivered_at timestamp, delivered_at timestamp, line_id bigint",
    key=("company_key",),
    bucket_by="company_key",
)
DICTIONARY = Table(
    "dictionary",
    "entity_key string, id bigint, first_delivered_at timestamp",
    key=("entity_key",),
    bucket_by="entity_key",
)
ID_COUNTER = Table("ids_given", "n_ids bigint")
SUMMARIES = Table(
    "summaries",
    "delivered_at timestamp, n_lines bigint, companies binary, investors binary",
)

_BLOCK_KEY_COLUMNS = ["feed", "delivered_at", "block"]
# 2^14 buckets give an HLL sketch of at most 16 KB, with a standard error under 1%.
_SKETCH_BITS = 14


def _load_pending(
    store: Store,
    feeds: Mapping[str, DataFrame],
    build_changes: Callable[[DataFrame], Mapping[Table, DataFrame]],
) -> None:
    landed = union_all(
        lines.withColumn("feed", F.lit(feed)) for feed, lines in feeds.items()
    )
    landed = landed.withColumn("block", F.shiftright("line_id", 6))
    line_mask = F.expr("shiftleft(1L, int(line_id & 63))")
    pending = stage(
        landed.select(
            *_BLOCK_KEY_COLUMNS, line_mask.alias("landed"), F.lit(0).alias("taken")
        )
        .union(store.read(DELIVERIES).select(*_BLOCK_KEY_COLUMNS, F.lit(0), "bits"))
        .groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(F.expr("bit_or(landed) & ~bit_or(taken) AS bits"))
        .where(F.col("bits") != 0)
    )
    delivery_times = (
        pending.rows.select(F.unix_micros("delivered_at")).distinct().collect()
    )
    for (delivery_micros,) in sorted(delivery_times):
        in_delivery = F.col("delivered_at") == F.timestamp_micros(
            F.lit(delivery_micros)
        )
        bitmaps = pending.rows.where(in_delivery)
        lines = (
            landed.where(in_delivery)
            .join(bitmaps, _BLOCK_KEY_COLUMNS)
            .where(line_mask.bitwiseAND(F.col("bits")) != 0)
        )
        with scratch_scope():
            store.commit("delivery", {**build_changes(lines), DELIVERIES: bitmaps})
    pending.release()


def load_investments(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load complete lines into a typed table, deduplicated by content, and return the table.

    A late-arriving line replaces its stored duplicate if its (delivered_at, line_id) is earlier.
    """
    store = Store(lines.sparkSession, out_dir)
    order_columns = ["delivered_at", "line_id"]
    columns = store.read(INVESTMENTS).columns

    def build_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        parsed = parse_investments(batch)
        validated = validate_rows(
            parsed, field_count=F.col("n_fields") != INVESTMENT_WIDTH
        )
        investments = valid_rows(validated).withColumns(
            {"digest": text_digest("line"), "delivery_date": utc_day("delivered_at")}
        )
        deduplicated = materialize(
            earliest_rows(investments.select(columns), ["digest"], order_columns)
        )
        existing = store.read(INVESTMENTS, matching=deduplicated.select("digest"))
        existing_versions = existing.select(
            "digest", F.struct(*order_columns).alias("known")
        )
        is_earliest = F.isnull("known") | (F.struct(*order_columns) < F.col("known"))
        return {
            INVESTMENTS: deduplicated.join(existing_versions, "digest", "left").where(
                is_earliest
            ),
            QUARANTINE: rejected(validated),
        }

    _load_pending(store, {"investment": lines}, build_changes)
    return store.read(INVESTMENTS).drop("delivered_at", "digest")


def upsert_register(lines: DataFrame, out_dir: str) -> DataFrame:
    """Upsert each company's latest record, by record date, and return the register."""
    store = Store(lines.sparkSession, out_dir)
    text_columns = ["name", "reg_number", "status"]
    version_columns = ["record_date", "delivered_at", "line_id"]

    def build_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        validated = validate_rows(
            parse_enterprises(batch), **layout_checks(ENTERPRISE_WIDTH)
        )
        updates = valid_rows(validated).select(
            "company_key",
            *(null_if_empty(F.col(column)).alias(column) for column in text_columns),
            "capital",
            *version_columns,
            F.col("delivered_at").alias("first_delivered_at"),
        )
        updates = materialize(updates)
        merged = (
            updates.unionByName(
                store.read(REGISTER, matching=updates.select("company_key"))
            )
            .groupBy("company_key")
            .agg(
                F.max(F.struct(*version_columns, *text_columns, "capital")).alias(
                    "entry"
                ),
                F.min("first_delivered_at").alias("first_delivered_at"),
            )
            .select("company_key", "entry.*", "first_delivered_at")
        )
        return {REGISTER: merged, QUARANTINE: rejected(validated)}

    _load_pending(store, {"enterprise": lines}, build_changes)
    return store.read(REGISTER).drop("delivered_at", "line_id")


def build_dictionary_changes(store: Store, keys: DataFrame) -> dict[Table, DataFrame]:
    """Build dictionary upserts from (entity_key, delivered_at) rows. Existing keys keep their ids."""
    first_seen = materialize(
        keys.groupBy("entity_key").agg(
            F.min("delivered_at").alias("first_delivered_at")
        )
    )
    existing = store.read(DICTIONARY, matching=first_seen.select("entity_key"))
    updates = first_seen.join(
        existing.withColumnRenamed("first_delivered_at", "since"), "entity_key", "left"
    )
    is_earlier = ~F.least("since", "first_delivered_at").eqNullSafe(F.col("since"))
    key_ordering = Ordering(["is_new"], ["entity_key"])
    updates = updates.withColumn("is_new", F.isnull("id"))
    updates = key_ordering.sliced(updates.where(F.col("is_new") | is_earlier))
    n_assigned_ids = store.read(ID_COUNTER).agg(F.sum("n_ids")).first()[0] or 0
    entity_id = F.coalesce("id", F.col("number") + n_assigned_ids)
    return {
        DICTIONARY: key_ordering.with_row_number(updates, "number").withColumn(
            "id", entity_id
        ),
        ID_COUNTER: updates.agg(F.count_if("is_new").alias("n_ids")),
    }


def extend_key_dictionary(
    enterprise_lines: DataFrame, investment_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Assign the next surrogate id to each new registry key and return the dictionary.

    Unlike the 18-digit encoding, these ids never collide; they are consecutive, starting at 1.
    """
    store = Store(enterprise_lines.sparkSession, out_dir)

    def extract_keys(lines: DataFrame, *columns: str) -> DataFrame:
        return lines.select(
            F.explode(F.array(*columns)).alias("entity_key"), "delivered_at"
        )

    def build_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        enterprises = complete_enterprises(batch.where(F.col("feed") == "enterprise"))
        investments = complete_investments(batch.where(F.col("feed") == "investment"))
        entity_keys = extract_keys(enterprises, "company_key").union(
            extract_keys(investments, "company_key", "investor_key")
        )
        return build_dictionary_changes(
            store, entity_keys.where(F.col("entity_key") != "")
        )

    feeds = {"enterprise": enterprise_lines, "investment": investment_lines}
    _load_pending(store, feeds, build_changes)
    return store.read(DICTIONARY)


def track_coverage(lines: DataFrame, out_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of companies and investors as of each delivery.

    Each delivery is stored as two mergeable HLL sketches, so earlier lines are not reprocessed.
    """
    store = Store(lines.sparkSession, out_dir)
    sketch_columns = {"companies": "company_key", "investors": "investor_key"}

    def build_changes(batch: DataFrame) -> dict[Table, DataFrame]:
        sketches = (
            F.hll_sketch_agg(null_if_empty(F.col(key)), _SKETCH_BITS).alias(name)
            for name, key in sketch_columns.items()
        )
        deliveries = complete_investments(batch).groupBy("delivered_at")
        return {SUMMARIES: deliveries.agg(F.count("*").alias("n_lines"), *sketches)}

    _load_pending(store, {"investment": lines}, build_changes)
    # An unpartitioned window is safe here because there is only one row per delivery.
    cumulative_window = Window.orderBy("delivered_at").rowsBetween(
        Window.unboundedPreceding, 0
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
            f"{name}_so_far"
        )
        for name in sketch_columns
    )
    return (
        store.read(SUMMARIES)
        .groupBy("delivered_at")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(F.hll_union_agg(name).alias(name) for name in sketch_columns),
        )
        .select("delivered_at", "n_lines", *estimates)
    )
