"""Fit, apply and inspect the random forests used by the supervised models."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns

# Sentinel for missing feature values. It is lower than any real value, so a tree split can isolate it.
MISSING_VALUE = -1_000_000

FOREST_PARAMS = {
    "numTrees": 16,
    "maxDepth": 8,
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "sqrt",
    "weightCol": "weight",
    "seed": 7,
}
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000


def _prepare_deterministic_examples(
    examples: DataFrame, features: Sequence[str]
) -> DataFrame | None:
    """Partition and sort the examples by content hash so training is reproducible. Return None if there are none.

    Duplicate examples are collapsed into one row with a ``weight``, so they cannot skew a partition.
    """
    row_count = examples.count()
    if not row_count:
        return None
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    weighted = (
        examples.fillna(MISSING_VALUE, list(features))
        .groupBy(*features, "target")
        .agg(*aliased_columns(weight="count(*)"))
    )
    hashed = weighted.selectExpr("*", "xxhash64(*) AS place")
    return hashed.repartition(num_partitions, "place").sortWithinPartitions("place")


def _constant_model(value: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {value} AS prediction FROM __THIS__")]
    )


def fit_scorer(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a model of the probability that the binary ``target`` is 1. Scores are constant unless both classes occur."""
    training = _prepare_deterministic_examples(examples, features)
    if training is None:
        return _constant_model("0D")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestRegressor(labelCol="target", **FOREST_PARAMS)
    return Pipeline(stages=[assembler, forest]).fit(training)


def fit_classifier(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a classifier for the string label in ``target``. Without examples, every prediction is null."""
    training = _prepare_deterministic_examples(examples, features)
    if training is None:
        return _constant_model("CAST(NULL AS STRING)")
    label_indexer = StringIndexer(
        inputCol="target", outputCol="class_no", stringOrderType="alphabetAsc"
    ).fit(examples)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="class_no", predictionCol="predicted_no", **FOREST_PARAMS
    )
    label_converter = IndexToString(
        inputCol="predicted_no", outputCol="prediction", labels=label_indexer.labels
    )
    return Pipeline(stages=[assembler, forest, label_converter]).fit(
        label_indexer.transform(training)
    )


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the model's ``prediction`` to each row."""
    return model.transform(df.fillna(MISSING_VALUE, list(features)))


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return feature importances in descending order, or an empty dict for a constant model."""
    if len(model.stages) == 1:
        return {}
    assembler, forest = model.stages[:2]
    importances = zip(
        assembler.getInputCols(),
        forest.featureImportances.toArray().tolist(),
        strict=True,
    )
    return dict(sorted(importances, key=lambda item: -item[1]))
