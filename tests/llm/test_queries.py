"""Tests for the named report queries and the pipeline on generated and hand-built corpora."""

import re
import zlib
from hashlib import sha256

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from holdgraph.llm import corpus, queries
from holdgraph.llm.__main__ import main
from holdgraph.plans.stages import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    check_passthrough_columns,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    get_reference_sql,
    stopping_at,
    table,
)

# Known credential formats as (regex, capture group, minimum length of that group).
CREDENTIAL_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.near_duplicates, queries.line_dedup],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(get_reference_sql(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


def test_secret_spans_match_reference_regexes(spark, data_dir):
    texts = dict(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.secret_spans(spark, data_dir).collect()
    for row in result:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                CREDENTIAL_PATTERNS.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in CREDENTIAL_PATTERNS
        )
        assert set(spans) <= set(row.spans.split(","))
    assert len(result) == len(texts) and any("live:" in row.spans for row in result)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_without_held_out_label_leakage(
    spark, data_root, tmp_path, query, label
):
    input_dir = data_root / "sf0.1"
    labels = pd.read_parquet(input_dir / "labels.parquet")
    scored = query(spark, str(input_dir)).toArrow()
    test_set = scored.to_pandas().query("held_out").merge(labels)
    assert (test_set.predicted == test_set[label]).groupby(
        test_set[label]
    ).mean().min() > 0.93

    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels[label] ^= is_held_out.astype(int)
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), scored)


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    scored = queries.language_model_scores(spark, data_dir).toPandas()
    assert set(scored.train_tokens) == {scored.query("not held_out").n_tokens.sum()}
    totals = scored.query("held_out").sum()
    assert totals.base_score < totals.score < 0


def test_cli_saves_report(spark, data_dir, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data-dir",
            data_dir,
            "--save-as",
            str(tmp_path / "verdicts"),
        ]
    )
    verdicts = pd.read_parquet(tmp_path / "verdicts").merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert all(verdicts.kept == (verdicts.quality == 1) & ~verdicts.base_failed)


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    footer = generate_text("footer", 60)
    question = generate_text("question", 30)
    original = generate_text("original", 200)
    table(spark, "item_id bigint, text string", [(1, question)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean = [
        (1, original),
        (None, generate_text("nameless", 50)),
        (2, generate_text("long", 30_000)),
    ]
    low_quality = [(3, generate_text(3, 50).upper()), *enumerate(EDGE_CASE_TEXTS, 100)]
    with_footer = [
        (doc_id, f"{generate_text(doc_id, 80)}\n{footer}") for doc_id in (4, 5, 6)
    ]
    line_deduped = [
        (4, generate_text(4, 80)),
        (5, generate_text(5, 80)),
        with_footer[2],
    ]
    duplicates = [(7, f"{original} again"), clean[0]]
    contaminated = [(8, f"{generate_text(8, 50)} {question}")]

    docs_df = documents(
        spark, clean + low_quality + with_footer + duplicates + contaminated
    )
    expected_by_stage = [
        with_footer + duplicates + contaminated,
        line_deduped + duplicates + contaminated,
        line_deduped + contaminated,
        line_deduped,
    ]
    for (_, apply_stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs_df = materialize(apply_stage(spark, docs_df, str(tmp_path)))
        assert_rows_equal(check_passthrough_columns(docs_df), clean + expected)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert_rows_equal(
        pieces_df.where("start = 0").select("doc_id"),
        [row[:1] for row in clean + line_deduped],
    )


def test_pipeline_runs_on_generated_and_empty_corpora(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    docs_df = corpus.read(spark, input_dir, "documents")
    line_deduped_df = corpus_pipeline.drop_shared_lines(spark, docs_df, input_dir)
    assert (
        line_deduped_df.dtypes == docs_df.dtypes
        and line_deduped_df.where("n_chars != length(text)").isEmpty()
    )
    assert (
        0.6
        < corpus_pipeline.run(spark, input_dir).where("start = 0").count()
        / docs_df.count()
        < 0.9
    )
    for name in ("documents", "benchmark"):
        corpus.read(spark, input_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.001")
    out_dir = str(tmp_path)
    with stopping_at("/decontamination"):
        corpus_pipeline.publish(spark, input_dir, out_dir)
    mtimes_before = get_file_mtimes(tmp_path / "near_dedup")
    corpus_pipeline.main(["--data-dir", input_dir, "--out-dir", out_dir])
    assert mtimes_before and get_file_mtimes(tmp_path / "near_dedup") == mtimes_before

    output_names = "sizes", "decontamination", "packing", "sequences"
    sizes, decontaminated, pieces, sequences = (
        pd.read_parquet(tmp_path / name) for name in output_names
    )
    sizes = sizes.sort_values("step")
    assert list(sizes.stage) == [
        "input",
        *(name for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert sizes.n_bytes.is_monotonic_decreasing and sizes.n_documents.iloc[-1] == len(
        decontaminated
    )
    assert set(pieces.doc_id) == set(decontaminated.doc_id)
    assert sequences.n_tokens.sum() == pieces.length.sum()
    with pytest.raises(FileExistsError):
        corpus_pipeline.publish(spark, str(data_root / "sf0.01"), out_dir)
