"""A classifier that predicts a host's role from its metrics, to suggest roles for unlabelled hosts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.signals import RESOURCES, plausible_percents
from fleetgauge.functions.units import ratio_in_out
from fleetgauge.operators.ordered import with_global_row_number
from fleetgauge.operators.samples import filter_valid_times
from fleetgauge.workspace import materialise

FEATURES = (*RESOURCES, "traffic_mix")


def build_host_features(samples: DataFrame) -> DataFrame:
    """Compute each host's mean resource usage and mean log inbound/outbound traffic ratio; null where unreported."""
    feature_cols: dict[str, Column] = {
        **plausible_percents(),
        "traffic_mix": F.ln(ratio_in_out()),
    }
    return (
        filter_valid_times(samples)
        .groupBy("host")
        .agg(*[F.avg(feature_cols[name]).alias(name) for name in FEATURES])
    )


def with_train_test_split(hosts: DataFrame, test_every: int = 4) -> DataFrame:
    """Add ``split_name``, holding out one in every ``test_every`` labelled hosts, ordered by name."""
    split = F.expr(f"if(position % {test_every} = 0, 'test', 'train')")
    labelled = with_global_row_number(
        hosts.filter("host_role IS NOT NULL"), "host", "position"
    ).withColumn("split_name", split)
    unlabelled = hosts.filter("host_role IS NULL").withColumn(
        "split_name", F.lit("unlabelled")
    )
    return labelled.drop("position").unionByName(unlabelled)


def fit_role_model(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that adds ``predicted_role`` to :func:`build_host_features`, imputing nulls with training means."""
    means = train_df.agg(*[F.avg(name).alias(name) for name in FEATURES]).first()
    impute_sql = ", ".join(
        f"coalesce({name}, {means[name] or 0.0!r}D) AS filled_{name}"
        for name in FEATURES
    )
    label_indexer = StringIndexer(
        inputCol="host_role", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in FEATURES], outputCol="features"
        ),
        LogisticRegression(family="multinomial", regParam=0.02, maxIter=30, tol=1e-3),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_role",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_roles(
    samples: DataFrame, samplers: DataFrame, model_path: str
) -> DataFrame:
    """Train on three quarters of the labelled hosts, save the model to a new path, and predict every host's role."""
    features = materialise(
        build_host_features(samples).join(
            samplers.select("host", "host_role"), "host", "left"
        )
    )
    hosts = materialise(with_train_test_split(features))
    train_df = hosts.filter("split_name = 'train'")
    if train_df.isEmpty():
        predictions = hosts.withColumn("predicted_role", F.lit(None).cast("string"))
    else:
        fit_role_model(train_df).save(model_path)
        predictions = PipelineModel.load(model_path).transform(hosts)

    (accuracy,) = (
        predictions.filter("split_name = 'test'")
        .selectExpr("avg(int(predicted_role = host_role))")
        .first()
    )
    print(f"Accuracy on the test hosts: {accuracy}")
    return predictions.select("host", "host_role", "split_name", "predicted_role")
