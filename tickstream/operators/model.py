"""Next-tick direction model: logistic regression on the tick features (Spark ML)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



MODEL_INPUTS = ["ret_5m_back", "sma_3_rel", "sma_10_rel", "vol_chg"]


def model_inputs(features: DataFrame) -> DataFrame:
    """Scale-free inputs: the return, both moving averages relative to close, and the volume change."""
    return features.withColumn("sma_3_rel", F.col("sma_3") / F.col("close_24h")).withColumn(
        "sma_10_rel", F.col("sma_10") / F.col("close_24h")
    )


def holdout_split(train: DataFrame, holdout=timedelta(days=1)) -> tuple[DataFrame, DataFrame]:
    """Rows before ``latest ts - holdout`` (and rows without ts) train; the rest are held out."""
    latest = train.agg(F.max("ts")).first()[0]
    if latest is None:
        return train, train.limit(0)
    split = F.lit(latest) - F.lit(holdout)
    fit = train.where(F.col("ts").isNull() | (F.col("ts") < split))
    held = train.where(F.col("ts") >= split)
    return fit, held


def fit_direction_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled rows (``target`` 'SUBE' or 'BAJA')."""
    labelled = model_inputs(train).withColumn("label", (F.col("target") == "SUBE").cast("double"))
    usable = labelled.where(F.greatest(*[F.isnan(c) | F.col(c).isNull() for c in MODEL_INPUTS]) == F.lit(False))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="error"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(usable)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prob_sube`` and ``predicted`` for every row."""
    scored = model.transform(model_inputs(rows))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep,
        prob.alias("prob_sube"),
        F.when(prob >= 0.5, F.lit("SUBE")).otherwise(F.lit("BAJA")).alias("predicted"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


