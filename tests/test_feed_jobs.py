"""Tests for feed job restarts, quarantining and incremental loads. All feed lines are synthetic."""

import hashlib
from collections import defaultdict

import pytest

from holdgraph.feeds import (
    end_to_end,
    exact_ids,
    jobs,
    loading,
    preparation,
    quality,
    register,
)
from holdgraph.sources.store import Store
from holdgraph.sources.text import read_lines
from tests.support import (
    assert_rows_equal,
    day,
    enterprise_line,
    get_file_mtimes,
    read_folder_lines,
    make_investment_line,
    settings,
    count_shuffles,
    stopping_at,
    table,
    write_text_file,
    collect_tuples,
)

COMPANY = "111111111169484849"
LEGAL_REP = "111111116948484949"
PERSON = "111111111111805555"
INSTITUTION = "149494898101998257"


def landed(spark, *deliveries):
    """Build a landed feed DataFrame from (day, lines) pairs."""
    rows = [
        (day(day_offset), line) for day_offset, lines in deliveries for line in lines
    ]
    return table(
        spark, "investment_feed", [(line_id, *row) for line_id, row in enumerate(rows)]
    )


@pytest.fixture
def feeds(tmp_path):
    investments = [
        make_investment_line("E001", "0.70", person="P77"),
        make_investment_line("E001", "0.3", name="Acme", number="R9"),
        make_investment_line("E001", "30%", person="P77"),
    ]
    return (
        write_text_file(tmp_path / "enterprises", [enterprise_line("E001"), "cut off"]),
        write_text_file(tmp_path / "investments", investments),
    )


def test_preparation_interrupted_between_outputs_writes_each_line_once(
    spark, feeds, tmp_path
):
    out_dir = tmp_path / "graph"
    with stopping_at("graph/edges"):
        jobs.prepare_group_graph(spark, *feeds, str(out_dir))
    jobs.prepare_group_graph(spark, *feeds, str(out_dir))
    assert read_folder_lines(out_dir / "vertices") == sorted(
        [f"{COMPANY} 1", f"{LEGAL_REP} 2", f"{PERSON} 2", f"{INSTITUTION} 1"]
    )
    assert read_folder_lines(out_dir / "edges") == sorted(
        [
            f"{PERSON} {COMPANY} 100",
            f"{INSTITUTION} {COMPANY} 104",
            f"{LEGAL_REP} {COMPANY} 101",
        ]
    )
    quarantine = spark.read.parquet(str(out_dir / "quarantine")).select(
        "source", "reason"
    )
    assert_rows_equal(
        quarantine, [("enterprise", "too_few_fields"), ("investment", "bad_share")]
    )


def test_preparation_generates_synthetic_shares(spark, feeds, tmp_path):
    graph_df = jobs.prepare_holder_graph(
        spark, *feeds, str(tmp_path / "graph"), share_seed=1
    )
    shares = sorted(row.attr for row in graph_df.where("element = 'edge'").collect())
    assert (
        len(set(shares)) == 4 and 0 < shares[0] and shares[2] < 1 and shares[3] == 105
    )


def test_synthetic_shares_are_independent_of_input_path_and_partitioning(
    spark, tmp_path
):
    lines = [make_investment_line(f"E{n % 50}", "") for n in range(200)]

    def generate_shares(subdir: str, max_partition_bytes: str) -> list[tuple]:
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            df = read_lines(spark, write_text_file(tmp_path / subdir / "feed", lines))
            return collect_tuples(
                preparation.encode_investments(df, share_seed=1)["line", "share"]
            )

    baseline = generate_shares("here", "1m")
    assert len(set(baseline)) == 200
    assert_rows_equal(generate_shares("elsewhere", "1k"), baseline)


def test_dictionary_ids_stay_unique_across_restart_and_incremental_load(
    spark, tmp_path
):
    key_a, key_b = "a-same-ending", "b-same-ending"
    holdings = [
        (key_a, "0.6", "P"),
        (key_a, "0.40", "Q"),
        (key_b, "0.1", "P"),
        (key_b, "0.9", ""),
    ]
    investments = [
        make_investment_line(key, share, person=person)
        for key, share, person in holdings
    ]
    initial_feeds = (
        write_text_file(tmp_path / "e", map(enterprise_line, [key_a, key_b, ""])),
        write_text_file(tmp_path / "i", investments),
    )
    dirs = str(tmp_path / "dictionary"), str(tmp_path / "out")
    with stopping_at("groups/edges"):
        exact_ids.prepare_exact_graphs(spark, *initial_feeds, *dirs)
    graph_df = exact_ids.prepare_exact_graphs(spark, *initial_feeds, *dirs)
    assert_rows_equal(
        graph_df.select("entity_key", "dst_key", "code"),
        [
            ("P", key_a, 100),
            ("Q", key_a, 104),
            ("P", key_b, 100),
            *((key, None, 2) for key in "PQP"),
        ]
        + [
            row
            for key in (key_a, key_b)
            for row in [(key, None, 1), (f"{key}1", None, 2)]
        ]
        + [(f"{key}1", key, 101) for key in (key_a, key_b)],
    )
    ids = dict(collect_tuples(graph_df.select("entity_key", "id")))
    assert sorted(ids.values()) == [1, 2, 3, 4, 5, 6]
    assert f"{ids['Q']} {ids[key_a]} 0.40" in read_folder_lines(
        tmp_path / "out/holders/edges"
    )
    assert_rows_equal(
        spark.read.parquet(f"{dirs[1]}/collisions").drop("run"), [(6, 4, 2)]
    )
    assert spark.read.parquet(f"{dirs[1]}/quarantine").count() == 2

    new_feeds = write_text_file(
        tmp_path / "e2", [enterprise_line("A")]
    ), write_text_file(tmp_path / "i2", [])
    graph_df = exact_ids.prepare_exact_graphs(spark, *new_feeds, *dirs)
    assert dict(collect_tuples(graph_df.select("entity_key", "id"))) == ids | {
        "A": 7,
        "A1": 8,
    }


def test_validation_detects_duplicates_without_shuffling_lines(spark):
    feed_df = landed(spark, (1, [enterprise_line("E1")] * 2))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles(quality.check_feeds(feed_df, feed_df)) == 0


def test_appending_legal_reps_preserves_existing_file(spark, feeds, tmp_path):
    write_text_file(tmp_path / "edges/old.txt", ["1 2 100", ""])
    mtimes_before = get_file_mtimes(tmp_path / "edges")
    for _ in range(2):
        edge_lines = jobs.append_legal_rep_edges(
            spark, feeds[0], str(tmp_path / "edges"), str(tmp_path / "q")
        )
    assert_rows_equal(
        edge_lines, [("1 2 100",), ("",), (f"{LEGAL_REP} {COMPANY} 101",)]
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "edges").items()


def test_holders_from_feeds_resumes_after_last_written_table(spark, feeds, tmp_path):
    out_dir = tmp_path / "out"
    with stopping_at("climb-0001"):
        end_to_end.holders_from_feeds(spark, *feeds, str(out_dir))
    mtimes_before = get_file_mtimes(out_dir / "holdings")
    holder_key = hashlib.md5(b"Acme").hexdigest() + "R9"
    assert_rows_equal(
        end_to_end.holders_from_feeds(spark, *feeds, str(out_dir)),
        [("E001", "ok", holder_key, 0.3, 1)],
    )
    assert mtimes_before and mtimes_before == get_file_mtimes(out_dir / "holdings")


def test_clean_and_quarantined_lines_reconcile_with_input(spark, tmp_path):
    valid_line = enterprise_line("E1")
    jobs.validate_feeds(
        landed(spark, (1, [valid_line, ""]), (2, [valid_line])),
        landed(spark),
        str(tmp_path),
    )
    verdicts = spark.read.parquet(str(tmp_path / "lines")).select("line", "verdict")
    assert_rows_equal(
        verdicts,
        [(valid_line, "clean"), ("", "quarantine"), (valid_line, "quarantine")],
    )
    counts = spark.read.parquet(str(tmp_path / "counts")).select(
        "delivered_at", "reason", "n_lines"
    )
    assert_rows_equal(
        counts, [(day(1), None, 1), (day(1), "blank", 1), (day(2), "repeat", 1)]
    )


def test_resumed_investment_load_matches_full_load_and_is_idempotent(spark, tmp_path):
    a, b, c = (
        make_investment_line("E1", share, person="P1") for share in ("0.1", "0.2", "x")
    )
    feed_df = landed(spark, (1, [a, a, "cut"]), (2, [b, a, "cut"]), (3, [c, b, a]))
    resumed_dir = str(tmp_path / "stepwise")
    with stopping_at("commit-00000001"):
        loading.load_investments(feed_df, resumed_dir)
    assert Store(spark, resumed_dir).read(loading.INVESTMENTS).count() == 1
    loaded_df = loading.load_investments(feed_df, resumed_dir)
    assert_rows_equal(
        loaded_df.select("line_id", "share"), [(0, 0.1), (3, 0.2), (6, None)]
    )
    assert_rows_equal(
        loaded_df, loading.load_investments(feed_df, str(tmp_path / "once"))
    )
    assert_rows_equal(
        Store(spark, resumed_dir).read(loading.QUARANTINE).select("line_id"),
        [(2,), (5,)],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    loading.load_investments(feed_df, resumed_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "load", [loading.load_investments, loading.upsert_register, loading.track_coverage]
)
def test_backfilling_partial_deliveries_matches_full_load(spark, tmp_path, load):
    lines = [make_investment_line(f"E{n}", "1", person="P") for n in range(45)]
    lines += [enterprise_line(f"E{n % 30}", name=str(n)) for n in range(46)]
    feed_df = landed(spark, (1, lines[20:80]), (2, lines * 2))
    load(feed_df.where("line_id % 2 = 1"), str(tmp_path / "halves"))
    backfilled_df = load(
        feed_df.where("line_id % 2 = 0 OR line_id > 100"), str(tmp_path / "halves")
    )
    assert_rows_equal(backfilled_df, load(feed_df, str(tmp_path / "fresh")))
    assert Store(spark, str(tmp_path / "fresh")).batches() == ["delivery"] * 2


def test_late_arriving_stale_version_does_not_overwrite_register_entry(spark, tmp_path):
    new_line = enterprise_line("E1", "new", dated="2024-05-01")
    old_line = enterprise_line("E1", "old")
    loading.upsert_register(landed(spark, (5, [new_line])), str(tmp_path))
    register_df = loading.upsert_register(
        landed(spark, (2, [old_line]), (9, [old_line])), str(tmp_path)
    )
    assert_rows_equal(
        register_df.select("name", "first_delivered_at"), [("new", day(2))]
    )


def test_matches_duplicate_keys_by_normalized_key_and_registration_number(spark):
    reg_numbers = {"ab": "7", "cd": "7", "e": "", "f": "", " ": "7"}
    enterprises = landed(
        spark, (1, [enterprise_line(key, number=n) for key, n in reg_numbers.items()])
    )
    investments = landed(
        spark, (1, [make_investment_line(key, "1") for key in ("cd", " AB", "e")])
    )
    duplicates = register.find_duplicate_keys(enterprises, investments)
    assert_rows_equal(duplicates, [(key, "cd", 3) for key in ("ab", " AB", "cd")])


def test_extending_key_dictionary_preserves_existing_ids(spark, tmp_path):
    enterprises = landed(spark, (1, [enterprise_line("m"), enterprise_line("z")]))
    initial_rows = collect_tuples(
        loading.extend_key_dictionary(enterprises, landed(spark), str(tmp_path))
    )
    all_enterprises = landed(spark, (1, [enterprise_line(key) for key in "mzb"]))
    investments = landed(spark, (1, [make_investment_line("m", "1", person="a")]))
    extended_df = loading.extend_key_dictionary(
        all_enterprises, investments, str(tmp_path)
    )
    assert_rows_equal(extended_df, [*initial_rows, ("a", 3, day(1)), ("b", 4, day(1))])
    late_enterprises = landed(spark, (0, [enterprise_line("z")]))
    backdated_df = loading.extend_key_dictionary(
        late_enterprises, investments, str(tmp_path)
    )
    assert ("z", 2, day(0)) in collect_tuples(backdated_df)


def test_coverage_updates_incrementally_without_earlier_lines(spark, tmp_path):
    def make_lines(ids):
        return [make_investment_line(f"E{n}", "1", person=f"P{n // 2}") for n in ids]

    blank_key_line = make_investment_line("", "1", person="")
    loading.track_coverage(
        landed(spark, (0, [blank_key_line]), (1, make_lines(range(6000)))),
        str(tmp_path),
    )
    new_feed = landed(
        spark,
        (2, [*make_lines(range(3000, 10_000)), "cut"]),
        (3, make_lines(range(50))),
    )
    empty, first, second, redelivered = sorted(
        collect_tuples(loading.track_coverage(new_feed, str(tmp_path)))
    )
    assert empty == (day(0), 1, 0, 0)
    assert first[1:] == (
        6000,
        pytest.approx(6000, rel=0.03),
        pytest.approx(3000, rel=0.03),
    )
    assert second[1:] == (
        7000,
        pytest.approx(10_000, rel=0.03),
        pytest.approx(5000, rel=0.03),
    )
    assert redelivered[2:] == second[2:]


def test_synthetic_shares_are_uniform_reproducible_and_determine_control(
    spark, tmp_path
):
    lines = [
        make_investment_line(f"E{n % 40}" * (n % 40 > 0), "x", width=34)
        for n in range(2500)
    ]
    feed_df = landed(spark, (1, [*lines, "cut"]))
    rows = collect_tuples(
        jobs.split_on_synthetic_shares(feed_df, str(tmp_path / "first"))
    )
    assert_rows_equal(
        jobs.split_on_synthetic_shares(
            feed_df.repartition(3), str(tmp_path / "second")
        ),
        rows,
    )
    shares = sorted(row[3] for row in rows)
    assert len(shares) == 2500 and 0 <= shares[0] and shares[-1] < 1
    assert all(abs(share - rank / 2500) < 0.04 for rank, share in enumerate(shares))
    max_shares = defaultdict(float)
    for _, company, _, share, _ in rows:
        max_shares[company] = max(max_shares[company], share)
    assert all(
        rel == (100 if share == max_shares[c] else 104) for _, c, _, share, rel in rows
    )
