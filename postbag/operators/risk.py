"""Predict the delivery failure risk of new events from historical send failures."""

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    octet_length,
    trim,
    when,
)

from postbag.functions import json, utc
from postbag.operators.delivery import event_keys
from postbag.schemas import EVENT_KEY
from postbag.sources import files
from postbag.sources.scratch import Scratch

# L2 penalty. Shrinks coefficients toward zero so rare types and sizes score near the average.
_REGULARIZATION_STRENGTH = 4.0

FEATURES = ["kind", "hour", "payload_form", "size_class", "size"]


def with_features(events: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns: compact row-level features used in place of the raw payload."""
    payload = col("payload")
    log_size = floor(log2(coalesce(octet_length(payload), lit(0)) + 1))
    payload_form = when(payload.isNull(), "none").when(
        json.is_object(payload), "object"
    )
    return events.withColumns(
        {
            "kind": concat_ws(":", "producer", lower(trim("event_type"))),
            "hour": utc.hour_of_day("received_at").cast("string"),
            "payload_form": payload_form.otherwise("broken"),
            "size_class": log_size.cast("string"),
            "size": log_size / 4,
        }
    )


def with_failure_label(events: DataFrame, failures: DataFrame) -> DataFrame:
    """Add the `failed` label, which is true if any attempt to send the event has failed."""
    failed_keys = event_keys(failures).withColumn("failed", lit(True))
    return events.join(failed_keys, EVENT_KEY, "left").fillna({"failed": False})


def train(labelled_events: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `failed` on the `FEATURES`.

    Events with identical features and label are first aggregated into one weighted row, so events
    are read once and the cost per optimizer iteration is independent of history size. Only hashed
    features seen in training get a coefficient, so an unseen type adds nothing to a score.
    """
    spark = labelled_events.sparkSession
    weighted_examples = labelled_events.groupBy(
        *FEATURES, col("failed").cast("bigint").alias("failed")
    ).count()
    # Add one featureless example per class so the model can be fitted even without any failures.
    prior = spark.range(2, numPartitions=1).toDF("failed").withColumn("count", lit(1))
    with Scratch(spark) as scratch:
        training_data = scratch.keep(
            weighted_examples.unionByName(prior, allowMissingColumns=True)
        )
        total_weight = training_data.agg(F.sum("count")).first()[0]
        regression = LogisticRegression(
            # With only the prior rows, the selector drops every feature, but at least one is needed.
            featuresCol="occurring" if total_weight > 2 else "hashed",
            labelCol="failed",
            weightCol="count",
            regParam=_REGULARIZATION_STRENGTH / total_weight,
            standardization=False,
            tol=1e-4,
        )
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="hashed", numFeatures=2**14
        )
        selector = VarianceThresholdSelector(
            featuresCol="hashed", outputCol="occurring"
        )
        return Pipeline(stages=[hasher, selector, regression]).fit(training_data)


def score(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `risk`, the predicted probability of a send failure, to events that have `FEATURES`."""
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(events).select(*events.columns, risk.alias("risk"))


def save(model: PipelineModel, model_dir: str) -> None:
    """Save a new model version. It becomes the latest once its `_COMPLETE` marker is written."""
    path = f"{model_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.save(path)
    files.touch(SparkSession.active(), f"{path}/_COMPLETE")


def load_latest_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest complete model from `model_dir`."""
    markers = files.glob_paths(spark, f"{model_dir}/*/_COMPLETE")
    if not markers:
        raise FileNotFoundError(f"no complete model in {model_dir}")
    return PipelineModel.load(max(markers).removesuffix("/_COMPLETE"))
