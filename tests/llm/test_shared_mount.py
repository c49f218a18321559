"""Tests for the text jobs on a simulated cluster that checkpoints to a shared mount."""

import pytest

import corpus_pipeline
from holdgraph.llm import queries
from tests.llm.corpora import generate_text
from tests.support import as_cluster, assert_rows_equal, table

IDS = range(40)
REPORT_QUERIES = [
    "language_model_scores",
    "near_duplicates",
    "line_dedup",
    "benchmark_contamination",
    "packed_pieces",
    "toxicity_scores",
    "secret_spans",
    "url_verdicts",
    "quality_scores",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # All texts, labels and URLs are synthetic.
    table_specs = {
        "documents": (
            "doc_id bigint, text string, source string",
            lambda n: (generate_text(n, 80), "web"),
        ),
        "benchmark": (
            "item_id bigint, text string",
            lambda n: (generate_text(f"question {n}", 20),),
        ),
        "labels": ("doc_id bigint, quality int, toxic int", lambda n: (n % 2, n // 20)),
        "pages": (
            "page_id bigint, url string",
            lambda n: (f"https://example.com/en/{n}",),
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, make_fields) in table_specs.items():
        df = table(spark, schema, [(n, *make_fields(n)) for n in IDS])
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    with as_cluster(spark, tmp_path_factory.mktemp("mount").as_uri()):
        yield str(corpus_dir)


def test_pipeline_packs_every_clean_document(spark, data_dir):
    first_pieces_df = corpus_pipeline.run(spark, data_dir).where("start = 0")
    assert_rows_equal(first_pieces_df.select("doc_id"), [(n,) for n in IDS])


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_covers_every_input_row(spark, data_dir, name):
    assert {row[0] for row in getattr(queries, name)(spark, data_dir).collect()} == set(
        IDS
    )
