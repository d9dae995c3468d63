"""An incident classifier for per-host ten-minute slots, trained on recorded incidents."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.analytics.incidents import with_span
from fleetgauge.analytics.signals import RESOURCES, SIGNALS, SLOT, slot_signals
from fleetgauge.functions.times import DAY, floor_to, from_micros
from fleetgauge.workspace import materialise


def build_slot_features(samples: DataFrame) -> DataFrame:
    """Build ``features`` per non-null host and ``slot``: resource usage and each signal's delta from its baseline.

    The baseline is the mean of the host's preceding slots, which avoids look-ahead leakage.
    Missing values are filled with zero.
    """
    preceding_window = (
        Window.partitionBy("host")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = {
        name: F.col(name) - F.avg(name).over(preceding_window) for name in SIGNALS
    }
    feature_cols = [
        *map(F.col, RESOURCES),
        *deltas.values(),
        F.greatest(*RESOURCES),
        F.greatest(*[deltas[name] for name in RESOURCES]),
        F.abs(deltas["net_in"] - deltas["net_out"]),
    ]
    features = F.array(*[F.coalesce(value, F.lit(0.0)) for value in feature_cols])
    return slot_signals(samples.filter("host IS NOT NULL")).select(
        "host", "slot", features.alias("features")
    )


def label_slots(slots: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``in_incident``: whether any of the host's incidents overlaps the slot for a non-zero duration.

    Incidents are aggregated to the latest end time per start slot, which is carried forward as a
    running maximum. This avoids a range join between slots and incidents.
    """
    incident_starts = (
        with_span(incidents)
        .filter("end_us > start_us")
        .groupBy("host", floor_to("start_us", SLOT).alias("slot"))
        .agg(F.max("end_us").alias("end_us"))
    )
    latest_end = F.max("end_us").over(Window.partitionBy("host").orderBy("slot"))
    return (
        slots.unionByName(incident_starts, allowMissingColumns=True)
        .withColumn("in_incident", (latest_end > F.col("slot")).eqNullSafe(True))
        .filter("end_us IS NULL")
        .drop("end_us")
    )


def fit_detector(labelled_slots: DataFrame) -> RandomForestClassificationModel:
    """Train a random forest on labelled slots, which must include both incident and non-incident examples."""
    train_df = labelled_slots.select(
        array_to_vector("features"), F.col("in_incident").cast("double")
    ).toDF("features", "label")
    return RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=5, seed=1
    ).fit(train_df)


def score_slots(slots: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Add ``risk_score``, from 0 to 1, to the output of :func:`build_slot_features`."""
    scored = model.transform(slots.withColumn("features", array_to_vector("features")))
    return scored.select(
        *slots.columns, vector_to_array(F.col("probability"))[1].alias("risk_score")
    ).drop("features")


def backtest_detector(
    samples: DataFrame, incidents: DataFrame, model_path: str
) -> DataFrame:
    """Train on all but the latest day of slots, save the model to a new path, and score the held-out day.

    If the training set has only one class, no model is trained and that class is used as the score.
    """
    labelled_slots = materialise(label_slots(build_slot_features(samples), incidents))
    (latest_slot,) = labelled_slots.agg(F.max("slot")).first()
    is_test = F.col("slot") > (latest_slot or 0) - DAY
    split_label_pairs = set(
        map(tuple, labelled_slots.select(is_test, "in_incident").distinct().collect())
    )

    if {(False, False), (False, True)} <= split_label_pairs:
        fit_detector(labelled_slots.filter(~is_test)).save(model_path)
        scored = score_slots(
            labelled_slots.filter(is_test),
            RandomForestClassificationModel.load(model_path),
        )
    else:
        scored = labelled_slots.filter(is_test).withColumn(
            "risk_score", F.lit(float((False, True) in split_label_pairs))
        )

    auc = None
    if {(True, False), (True, True)} <= split_label_pairs:
        scores_and_labels = scored.selectExpr(
            "risk_score", "CAST(in_incident AS DOUBLE) AS label"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score").evaluate(
            scores_and_labels
        )
    print(f"Area under the ROC curve on the newest day: {auc}")
    return scored.select(
        "host", from_micros("slot").alias("slot_start"), "in_incident", "risk_score"
    )
