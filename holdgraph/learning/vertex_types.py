"""Predict the types of ids missing from the vertex table, using edge counts by relation type."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdgraph.codes import GROUP_CODES
from holdgraph.learning.training import (
    fit_and_save,
    held_out_split,
    tie_counts,
    with_prediction,
)
from holdgraph.operators.graph import vertex_types
from holdgraph.plans.stages import JobFolder, materialize

KNOWN_TYPES = (GROUP_CODES.enterprise, GROUP_CODES.person, GROUP_CODES.other_body)


def predict_vertex_types(
    relations: DataFrame, vertices: DataFrame, out_dir: str
) -> DataFrame:
    """Return (id, known_type, split, predicted_type) per endpoint and save ``out_dir/model``."""
    job = JobFolder(relations.sparkSession, out_dir, relations, vertices)
    edge_counts = tie_counts(relations)
    labels = vertex_types(vertices.where(F.col("vtype").isin(*KNOWN_TYPES))).toDF(
        "id", "label"
    )
    split = held_out_split(F.col("id"), unlabelled="unknown")
    dataset = materialize(
        edge_counts.join(labels, "id", "left").withColumn("split", split)
    )
    model = fit_and_save(
        DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=3, seed=0),
        dataset.where(F.col("split") == "train"),
        edge_counts.drop("id").columns,
        job,
    )
    return with_prediction(
        model, dataset, untrained=F.lit(GROUP_CODES.enterprise)
    ).select(
        "id",
        F.col("label").alias("known_type"),
        "split",
        F.col("prediction").cast("int").alias("predicted_type"),
    )
