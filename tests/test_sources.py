"""Tests for text file I/O and the table store."""

import gzip
from dataclasses import replace

import pytest

from holdgraph.sources import store as stores
from holdgraph.sources.graph_files import TYPED_EDGE, WEIGHTED_EDGE, read_graph_file
from holdgraph.sources.screening import MalformedInput
from holdgraph.sources.store import Store, Table, compute_changeset
from holdgraph.sources.text import TextFiles, append_lines, read_lines
from tests.support import (
    assert_rows_equal,
    read_folder_lines,
    stopping_at,
    table,
    write_text_file,
)

PRICES = Table("prices", "item bigint, price int", key=("item",))
LOG = Table("log", "item bigint, price int")


def test_line_ids_preserve_order_across_numbered_files(spark, tmp_path):
    write_text_file(tmp_path / "part-10", ["d", "c"])
    write_text_file(tmp_path / "part-9", ["b", "", "a"])
    lines = read_lines(spark, str(tmp_path)).orderBy("line_id")
    assert [row.line for row in lines.collect()] == ["b", "", "a", "d", "c"]


def test_gzipped_crlf_file_is_read_and_repartitioned(spark, tmp_path):
    (tmp_path / "edges.gz").write_bytes(gzip.compress(b"1 2 0.5\r\n3 4 5.0E-4\r\n"))
    edges = read_graph_file(
        spark, TextFiles(str(tmp_path), partitions=3), WEIGHTED_EDGE
    )
    assert_rows_equal(edges, [(1, 2, 0.5), (3, 4, 0.0005)])
    assert edges.rdd.getNumPartitions() == 3


def test_malformed_line_is_skipped_except_in_strict_mode(spark, tmp_path):
    path = write_text_file(tmp_path / "edges", ["1 2 100", "1 2"])
    assert_rows_equal(read_graph_file(spark, path, TYPED_EDGE), [(1, 2, 100)])
    with pytest.raises(MalformedInput, match="too_few_fields"):
        read_graph_file(spark, path, TYPED_EDGE, strict=True)


def test_append_is_idempotent_after_interruption(spark, tmp_path):
    write_text_file(tmp_path / "old.txt", ["old"])
    lines = spark.range(0, 6, numPartitions=3).selectExpr("string(id) AS line")
    with stopping_at("batch=first"):
        append_lines(lines, str(tmp_path), "first")
    assert_rows_equal(read_lines(spark, str(tmp_path)).select("line"), [("old",)])
    append_lines(lines, str(tmp_path), "first")
    append_lines(lines, str(tmp_path), "first")
    assert read_folder_lines(tmp_path) == [*"012345", "old"]
    append_lines(lines, str(tmp_path), "second")
    assert read_folder_lines(tmp_path) == [*"001122334455", "old"]


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=4)
    snapshots = [
        [(1, 1), (2, 2)],
        [(1, 5), (2, 2), (3, None)],
        [(3, None)],
        [(1, 7), (3, 3)],
        [(1, 8)],
    ]
    for version, snapshot in enumerate(snapshots):
        new_df = table(spark, PRICES.schema, snapshot)
        store.commit(
            f"state-{version}",
            {PRICES: compute_changeset(PRICES, store.read(PRICES), new_df)},
        )
        assert_rows_equal(store.read(PRICES), snapshot)
    assert store.has("compaction") and store.latest() == "state-4"
    assert_rows_equal(
        store.read(PRICES, matching=table(spark, "item bigint", [(1,), (3,)])), [(1, 8)]
    )


def test_interrupted_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_df, second_df = (
        table(spark, PRICES.schema, [(1, price)]) for price in (1, 2)
    )
    store.commit("first", {PRICES: first_df, LOG: first_df})
    with stopping_at("second"):
        store.commit("second", {PRICES: second_df, LOG: second_df})
    assert not store.has("second")
    assert_rows_equal(store.read(PRICES).union(store.read(LOG)), [(1, 1), (1, 1)])
    store.commit("second", {PRICES: second_df, LOG: second_df})
    assert_rows_equal(store.read(PRICES), [(1, 2)])
    assert_rows_equal(store.read(LOG), [(1, 1), (1, 2)])


def test_lookup_prunes_buckets_and_small_parts_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "ROWS_PER_BUCKET", 50)
    prices, log = (replace(table_def, bucket_by="item") for table_def in (PRICES, LOG))
    store = Store(spark, str(tmp_path), max_parts=3)
    initial_df = spark.range(800).selectExpr("id AS item", "0 AS price")
    store.commit("first", {prices: initial_df, log: initial_df})
    for price in range(1, 5):
        rows = [(7, price, False), (price, 0, True)]
        changes = table(spark, f"{PRICES.schema}, is_deleted boolean", rows)
        store.commit(str(price), {prices: changes, log: changes})

    assert (store.read(prices).count(), store.read(log).count()) == (796, 808)
    lookup_keys = table(spark, "item int", [(1,), (7,), (None,)])
    assert_rows_equal(store.read(prices, matching=lookup_keys), [(7, 4)])
    for table_def in (prices, log):
        files = store.read(table_def, matching=lookup_keys).inputFiles()
        assert spark.read.parquet(*files).count() < 200
        assert len({file.split("/commit-")[1][:8] for file in files}) <= 2


def test_store_recognizes_initial_input_at_new_path(spark, tmp_path):
    def make_parquet_input(name: str, price: int):
        table(spark, PRICES.schema, [(1, price)]).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    store = Store(spark, str(tmp_path / "store"))
    initial_df = make_parquet_input("first", 1)
    store.open(lambda: {PRICES: initial_df}, initial_df)
    store.open(lambda: pytest.fail("opened twice"), make_parquet_input("moved", 1))
    with pytest.raises(FileExistsError):
        store.open(dict, make_parquet_input("other", 2))
