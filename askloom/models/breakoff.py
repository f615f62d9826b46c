"""Predict tracker survey breakoff from the fields known at the start of a response."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from askloom.analysis.tracker import EMBEDDED_FIELDS, get_tracker_responses
from askloom.session import materialize

_NUM_FEATURES = 1 << 12
# L2 regularisation: a prior that each category has little effect on the odds, weighted as about this many responses.
_PRIOR_RESPONSES = 4.0


def predict_breakoff_risk(codes: DataFrame, test_start_date: date) -> DataFrame:
    """Predict each response's breakoff probability using logistic regression on its embedded fields.

    The model is trained only on responses started before `test_start_date`. These are pre-aggregated
    by category combination to keep the training set small. Categories are hashed, so an unseen
    category has no effect on the prediction.
    """
    labelled = codes.filter(col("finished").isin("0", "1"))
    tracker_responses = get_tracker_responses(
        labelled, "start_date", "finished", *EMBEDDED_FIELDS
    )
    responses = materialize(
        tracker_responses.dropna(subset="start_date").select(
            "response_id",
            (col("start_date").cast("date") >= lit(test_start_date)).alias("is_test"),
            (col("finished") == "0").alias("broke_off"),
            *EMBEDDED_FIELDS,
        )
    )
    label = col("broke_off").cast("double").alias("label")
    output_columns = ["response_id", "is_test", "broke_off"]
    train_counts = materialize(
        responses.filter("not is_test").groupBy(*EMBEDDED_FIELDS, label).count()
    )
    n_train, n_breakoffs = (
        total or 0
        for total in train_counts.agg(
            F.sum("count"), F.sum(col("label") * col("count"))
        ).first()
    )
    if n_breakoffs in (0, n_train):
        return responses.select(
            *output_columns, lit((n_breakoffs + 1) / (n_train + 2)).alias("risk")
        )

    hasher = FeatureHasher(
        inputCols=list(EMBEDDED_FIELDS), outputCol="features", numFeatures=_NUM_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_RESPONSES / n_train,
        standardization=False,
        tol=1e-4,
    )
    predictions = estimator.fit(hasher.transform(train_counts)).transform(
        hasher.transform(responses)
    )
    return predictions.select(
        *output_columns, vector_to_array("probability")[1].alias("risk")
    )
