"""Cluster accounts into behavioural peer groups as a basis for group-specific thresholds."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns, select_list
from paysieve.models.store import load_model, save_model
from paysieve.scaling.joins import lookup
from paysieve.sources.scratch import Checkpoint, checkpoint
from paysieve.sources.tables import replace_table

COUNT_COLUMNS = (
    "sent_count",
    "received_count",
    "distinct_receivers",
    "distinct_senders",
    "active_days",
)
SCALED_COLUMNS = tuple(f"scaled_{column}" for column in COUNT_COLUMNS)


def _fit_log_scaler(accounts: Checkpoint) -> SQLTransformer:
    """Build a transformer that standardises log1p of each count to zero mean and unit variance, or 0 if constant."""
    scaled_exprs = {}
    for column, scaled_column in zip(COUNT_COLUMNS, SCALED_COLUMNS, strict=True):
        mean = accounts.figures[f"mean_{column}"]
        stddev = accounts.figures[f"deviation_{column}"]
        scaled_exprs[scaled_column] = (
            f"(log1p({column}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        )
    return SQLTransformer(
        statement=f"SELECT *, {select_list(scaled_exprs)} FROM __THIS__"
    )


def _fit(
    accounts: Checkpoint, distinct_profiles: Checkpoint, num_groups: int
) -> PipelineModel:
    feature_stages = [
        _fit_log_scaler(accounts),
        VectorAssembler(inputCols=list(SCALED_COLUMNS), outputCol="features"),
    ]
    if distinct_profiles.rows < 2:
        return PipelineModel(
            [
                *feature_stages,
                SQLTransformer(statement="SELECT *, 0 AS peer_group FROM __THIS__"),
            ]
        )
    kmeans = KMeans(
        k=num_groups,
        weightCol="accounts",
        predictionCol="peer_group",
        maxIter=50,
        tol=0.005,
        seed=7,
    )
    return PipelineModel(
        [
            *feature_stages,
            kmeans.fit(
                PipelineModel(feature_stages).transform(distinct_profiles.frame)
            ),
        ]
    )


def account_peer_groups(
    profiles: DataFrame, model_dir: str, num_groups: int = 8
) -> DataFrame:
    """Cluster account activity profiles with k-means and compute each account's distance to its centroid.

    Most accounts share their five counts with many others, so only distinct combinations are clustered, weighted by
    account count. The scaling and clustering pipeline is saved under ``model`` and the centroids under ``centres``.
    """
    spark = profiles.sparkSession
    accounts = Checkpoint(
        profiles.select("account", *COUNT_COLUMNS),
        **{f"mean_{column}": f"avg(log1p({column}))" for column in COUNT_COLUMNS},
        **{
            f"deviation_{column}": f"IF(min({column}) = max({column}), 0, stddev_pop(log1p({column})))"
            for column in COUNT_COLUMNS
        },
    )
    distinct_profiles = Checkpoint(
        accounts.frame.groupBy(*COUNT_COLUMNS)
        .agg(*aliased_columns(accounts="count(*)"))
        .sortWithinPartitions(*COUNT_COLUMNS)
    )
    save_model(
        spark, _fit(accounts, distinct_profiles, num_groups), f"{model_dir}/model"
    )
    clustered = checkpoint(
        load_model(spark, f"{model_dir}/model")
        .transform(distinct_profiles.frame)
        .drop("features")
    )

    centroid_aggs = {
        f"centre_{column}": f"sum(accounts * {column}) / sum(accounts)"
        for column in SCALED_COLUMNS
    }
    centroids = replace_table(
        clustered.groupBy("peer_group").agg(*aliased_columns(**centroid_aggs)),
        f"{model_dir}/centres",
    )
    distance_expr = (
        "sqrt("
        + " + ".join(f"pow({column} - centre_{column}, 2)" for column in SCALED_COLUMNS)
        + ")"
    )
    distances = lookup(clustered, centroids, ["peer_group"]).selectExpr(
        "*", f"{distance_expr} AS centre_distance"
    )
    return lookup(accounts.frame, distances, COUNT_COLUMNS).select(
        "account", "peer_group", "centre_distance"
    )
