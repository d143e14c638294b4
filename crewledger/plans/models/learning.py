"""Shared model utilities: categorical encoding, logistic regression and metrics reporting."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.functions.constants import typed_literal
from crewledger.runtime import freeze
from crewledger.sources.database import open_output

# Floating-point summation order varies between runs; results are reproducible to this precision.
_PROBABILITY_DIGITS = 6
_MAX_ITERATIONS = 50
_CELLS_PER_TASK = 500_000

_log = logging.getLogger(__name__)


def to_category(column: Column | str) -> Column:
    """Cast a column to a string category label, treating null as its own category."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("none"))


def fit_encoder(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str] = ()
) -> PipelineModel:
    """Fit a pipeline that builds ``features``. Categories unseen in ``df`` encode as all zeros."""
    index_cols = [f"_index_{name}" for name in categorical_cols]
    one_hot_cols = [f"_is_{name}" for name in categorical_cols]
    stages = [
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(df)


def linear_score_expr(
    encoder: PipelineModel, model: LinearRegressionModel | LogisticRegressionModel
) -> Column:
    """Build a model's linear predictor from the raw columns, avoiding a feature vector per row."""
    indexer, _, assembler = encoder.stages
    categorical_cols = indexer.getInputCols()
    weights = iter(model.coefficients.toArray().tolist())
    score = F.lit(model.intercept)
    for name, labels in zip(categorical_cols, indexer.labelsArray, strict=True):
        weight_map = typed_literal(
            {label: next(weights) for label in labels}, "map<string, double>"
        )
        score += or_zero(F.try_element_at(weight_map, F.col(name)))
    for name in assembler.getInputCols()[len(categorical_cols) :]:
        score += next(weights) * F.col(name)
    return score


def estimate_probability(
    train_df: DataFrame,
    label_col: str,
    df: DataFrame,
    categorical_cols: Sequence[str],
    l2_penalty: float,
) -> DataFrame:
    """Fit on ``train_df`` and add the predicted ``probability`` of a boolean label to ``df``.

    Training rows are pre-aggregated into counts per category combination, so they are scanned once
    and the logistic regression iterates over the counts. ``l2_penalty`` shrinks coefficients toward
    zero and is divided by the training row count. With no training rows, the probability is 0.5.
    """
    grouped = freeze(
        train_df.groupBy(
            *categorical_cols, F.col(label_col).cast("int").alias("label")
        ).count()
    )
    aggregates = (F.count("*"), F.sum("count"), F.sum(F.col("count") * F.col("label")))
    group_count, total, positives = grouped.agg(*map(or_zero, aggregates)).first()
    if positives in (0, total):
        return df.withColumn("probability", F.lit((positives + 1) / (total + 2)))

    # Use few partitions to keep each iteration fast, and sort them to make the sums reproducible.
    num_partitions = math.ceil(group_count / _CELLS_PER_TASK)
    partitioned = grouped.repartition(
        num_partitions, *categorical_cols
    ).sortWithinPartitions(*grouped.columns)
    encoder = fit_encoder(grouped, categorical_cols)
    model = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty / total,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(encoder.transform(partitioned))
    log_odds = linear_score_expr(encoder, model)
    probability = F.round(1 / (1 + F.exp(-log_odds)), _PROBABILITY_DIGITS)
    return df.withColumn("probability", probability)


def publish_report(table_name: str, report: DataFrame, output: str | None) -> None:
    """Write a model's single-row metrics report to ``table_name`` and log it."""
    draft = open_output(report.sparkSession, output)
    metrics = draft.replace(table_name, report).first().asDict()
    draft.publish()
    _log.info("%s in %s: %s", table_name, draft.folder.uri, metrics)
