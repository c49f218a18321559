"""Tests for the command-line interface."""

import inspect

import pytest

from holdgraph import cli
from holdgraph.catalog import get_all_queries
from holdgraph.sources.screening import MalformedInput
from tests.support import (
    assert_rows_equal,
    enterprise_line,
    read_folder_lines,
    make_investment_line,
    write_text_file,
)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    for name, query in get_all_queries().items():
        assert name in output and inspect.getdoc(query) in output


def test_holder_and_group_searches_end_to_end(spark, tmp_path):
    # The feed lines are synthetic test data.
    enterprises = write_text_file(tmp_path / "enterprises", [enterprise_line("E001")])
    investment = make_investment_line("E001", "0.6", "Acme", "R9")
    investments = write_text_file(tmp_path / "investments", [investment])
    company = 111111111169484849
    institution = 149494898101998257
    feed_args = f"--enterprise-feed {enterprises} --investment-feed {investments}"
    for command in [
        f"prepare-holder-graph {feed_args} --out-dir ~/h",
        f"holders --vertices ~/h/vertices --edges ~/h/edges --companies {company} --out-dir ~/top",
        f"prepare-group-graph {feed_args} --out-dir ~/g",
        f"groups --vertices ~/g/vertices --edges ~/g/edges --parents {institution} --out-dir ~/in",
        "snapshot --vertices ~/h/vertices --edges ~/h/edges --weighted --out-dir ~/snapshot",
        f"snapshot-holders --snapshot ~/snapshot --companies {company} --out-dir ~/published",
    ]:
        cli.main(command.replace("~", str(tmp_path)).split())
    holders = spark.read.parquet(str(tmp_path / "top/holders")).drop("run")
    assert_rows_equal(holders, [(company, "ok", institution, 0.6, 1)])
    assert f"{company}  1   1    2    {institution}" in read_folder_lines(
        tmp_path / "in/result"
    )
    assert spark.read.parquet(str(tmp_path / "snapshot/edges")).count() == 2
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/published/*/holders"), holders)


def test_runs_and_saves_named_query(spark, awkward_dir, tmp_path):
    command = ["run", "graph_profile", "--data-dir", awkward_dir]
    cli.main([*command, "--save-as", str(tmp_path / "profile")])
    assert "n_rows" in spark.read.parquet(str(tmp_path / "profile")).columns
    with pytest.raises(SystemExit, match="keeps no tables"):
        cli.main([*command, "--out-dir", str(tmp_path)])


def test_forwards_options_to_table_jobs(spark, awkward_dir, tmp_path):
    def run_command(command, *options):
        dir_args = ["--data-dir", awkward_dir, "--out-dir", f"{tmp_path}/{command}"]
        cli.main([command, *dir_args, *options])

    with pytest.raises(MalformedInput):
        run_command("validate-graph-files", "--strict")

    run_command("components", "--spreading", "12345")
    components = spark.read.parquet(f"{tmp_path}/components/components")
    assert_rows_equal(components.select("component_size").distinct(), [(1,)])

    edges = spark.read.parquet(f"{awkward_dir}/relation_edges.parquet")
    parent_id = edges.where("rel = 104 AND src != dst").first().src
    run_command("genealogy", "--parents", str(parent_id))
    members = spark.read.parquet(f"{tmp_path}/genealogy/*/members")
    assert_rows_equal(members.select("parent_id").distinct(), [(parent_id,)])
