"""Score enterprises with a shell-company classifier trained on analyst reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import CONTROL, EXECUTIVE, GROUP_CODES, LEGAL_REP, MINORITY
from holdgraph.groups.people import normalize_addresses, with_resident_count
from holdgraph.learning.training import TEST_FROM, fit_and_save, tie_counts, with_chance
from holdgraph.operators.graph import lookup_join, typed_edges, vertex_types
from holdgraph.operators.versions import latest_rows
from holdgraph.plans.stages import JobFolder, materialize


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return (id, label, reviewed_at) from each company's latest conclusive review."""
    labelled_reviews = reviews.where(F.col("is_shell").isin(0, 1))
    return latest_rows(
        labelled_reviews, ["company_id"], ["reviewed_at", "review_id"]
    ).select(
        F.col("company_id").alias("id"), F.col("is_shell").alias("label"), "reviewed_at"
    )


def build_company_features(
    relations: DataFrame, vertices: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compute each enterprise's edge counts and the maximum related-party features per role.

    Shell companies tend to be run by people who hold roles in many companies and share an
    address with many other people.
    """
    edges = typed_edges(relations).distinct()
    types = vertex_types(vertices)
    address_features = (
        with_resident_count(normalize_addresses(addresses))
        .groupBy(F.col("person_id").alias("id"))
        .agg(F.log1p(F.max("n_persons")).alias("crowd"))
    )
    party_features = (
        edges.groupBy(F.col("src").alias("id"))
        .agg(F.log(F.count_distinct("dst")).alias("mandates"))
        .join(address_features, "id", "left")
        .join(types, "id", "left")
        .withColumn(
            "is_firm", (F.col("vtype") == GROUP_CODES.enterprise).cast("double")
        )
    )
    feature_cols = ["mandates", "crowd", "is_firm"]
    role_features = (
        lookup_join(
            edges,
            party_features,
            "src",
            "inner",
            **{name: name for name in feature_cols},
        )
        .groupBy(F.col("dst").alias("id"))
        .agg(
            *(
                F.max(F.when(F.col("rel") == rel, F.col(name))).alias(f"{name}_{rel}")
                for name in feature_cols
                for rel in (CONTROL, LEGAL_REP, EXECUTIVE, MINORITY)
            )
        )
    )
    enterprises = types.where(F.col("vtype") == GROUP_CODES.enterprise).select("id")
    features = enterprises.join(tie_counts(relations), "id", "left").join(
        role_features, "id", "left"
    )
    return features.fillna(0.0, features.drop("id").columns)


def score_shell_companies(
    reviews: DataFrame,
    relations: DataFrame,
    vertices: DataFrame,
    addresses: DataFrame,
    out_dir: str,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Return (company_id, label, split, score) for every enterprise.

    Labels dated before ``test_from`` are used for training; the rest are held out for evaluation.
    Writes ``model``, ``scores`` and ``metrics`` under ``out_dir``.
    """
    job = JobFolder(
        reviews.sparkSession,
        out_dir,
        reviews,
        relations,
        vertices,
        addresses,
        test_from,
    )
    features = build_company_features(relations, vertices, addresses)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("reviewed_at") < F.lit(test_from), "train")
        .otherwise("test")
    )
    dataset = materialize(
        features.join(verdicts(reviews), "id", "left").withColumn("split", split)
    )
    model = fit_and_save(
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30),
        dataset.where(F.col("split") == "train"),
        features.drop("id").columns,
        job,
    )
    scores = with_chance(model, dataset, untrained=F.lit(0.5)).select(
        F.col("id").alias("company_id"), "label", "split", "score"
    )
    scores = job.table("scores", scores)

    test_scores = scores.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_scores)
    metrics = test_scores.agg(
        F.count("*").alias("n_test"),
        F.sum("label").alias("n_shells"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
    job.table("metrics", metrics)
    return scores
