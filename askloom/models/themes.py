"""Classify tracker comments by theme, using manually coded comments as training data."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexer,
    VarianceThresholdSelector,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    log2,
    min_by,
    struct,
)

from askloom.analysis.tracker import get_tracker_responses
from askloom.functions.text import words
from askloom.session import materialize


def _extract_feature_tokens(text: Column) -> Column:
    """Return a comment's distinct words plus a log2 length bucket token, so that even '-' has a feature."""
    length_token = concat(lit("length:"), floor(log2(length(text))).cast("string"))
    return array_append(array_distinct(words(text)), length_token)


def _fit_feature_hasher(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that hashes `evidence` tokens into `features`, using every word without building a vocabulary.

    Buckets unused in training would only absorb probability mass from smoothing. After adding an
    empty example, these are the only zero-variance buckets, so the variance selector drops them.
    """
    with_empty_row = train_df.select("evidence").union(
        train_df.sparkSession.range(1).select(array())
    )
    selector = VarianceThresholdSelector(featuresCol="buckets", outputCol="features")
    return Pipeline(
        stages=[HashingTF(inputCol="evidence", outputCol="buckets"), selector]
    ).fit(with_empty_row)


def classify_comment_themes(
    labels: DataFrame, themes: DataFrame, test_start_date: date
) -> DataFrame:
    """Return each comment's latest manually coded theme, if any, and the theme predicted by naive Bayes.

    Comments coded on or after `test_start_date` are held out for evaluation.
    """
    age = lit(test_start_date).cast("timestamp_ntz") - col("coded_at")
    latest_themes = themes.groupBy("response_id").agg(
        F.max("coded_at").alias("coded_at"),
        min_by("theme", struct(age, "theme")).alias("coded_theme"),
    )
    is_test = coalesce(col("coded_at").cast("date") >= lit(test_start_date), lit(False))
    output_columns = ["response_id", "coded_theme", "is_test"]
    comments = materialize(
        get_tracker_responses(labels, "q5")
        .dropna()
        .join(latest_themes, "response_id", "left")
        .withColumns(
            {"is_test": is_test, "evidence": _extract_feature_tokens(col("q5"))}
        )
        .select(*output_columns, "evidence")
    )
    train_df = comments.filter("coded_theme is not null and not is_test")
    if train_df.isEmpty():
        return comments.select(
            *output_columns, lit(None).cast("string").alias("predicted_theme")
        )

    label_indexer = StringIndexer(
        inputCol="coded_theme", outputCol="label", stringOrderType="alphabetAsc"
    )
    stages = [label_indexer, _fit_feature_hasher(train_df), NaiveBayes(smoothing=0.3)]
    model = Pipeline(stages=stages).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_theme",
        labels=model.stages[0].labels,
    )
    return label_decoder.transform(model.transform(comments)).select(
        *output_columns, "predicted_theme"
    )
