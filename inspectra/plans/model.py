"""Predicting lot rejection from the lot's own measurements, with Spark ML.

Features are aggregated per lot from its inspection results (share and
count of out-of-spec results, normalised deviations from target, missing
values) plus the lot quantity; decision columns are never used.  A logistic
regression is trained on decided lots created before a cut-off date and
scores the decided lots created from that date on.  Feature aggregation,
training and scoring all run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import date_lit
from ..sources.store import work_folder

TRAIN_BEFORE = dt.date(2026, 1, 1)
FEATURES = (
    "n_results",
    "n_out_of_spec",
    "share_out_of_spec",
    "n_unjudged",
    "mean_abs_deviation",
    "max_abs_deviation",
    "log_lot_quantity",
)


def lot_features(dim_lot: DataFrame, results: DataFrame) -> DataFrame:
    """Decided in-perimeter lots with measurement features and the label ``is_rejected``."""
    width = F.col("upper_spec_limit") - F.col("lower_spec_limit")
    deviation = F.when(width > 0, F.abs(F.col("measured_value") - F.col("target_value")) / width)
    per_lot = results.groupBy("inspection_lot_number").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(~F.col("is_in_spec")).alias("n_out_of_spec"),
        F.count_if(F.col("is_in_spec").isNull()).alias("n_unjudged"),
        F.avg(deviation).alias("mean_abs_deviation"),
        F.max(deviation).alias("max_abs_deviation"),
    )
    lots = dim_lot.filter(F.col("is_accepted") | F.col("is_rejected")).select(
        "inspection_lot_number", "lot_creation_date", "lot_quantity", "is_rejected"
    )
    j = lots.join(per_lot, "inspection_lot_number", "left")
    return j.select(
        "inspection_lot_number",
        "lot_creation_date",
        F.col("is_rejected").cast("double").alias("label"),
        F.coalesce(F.col("n_results"), F.lit(0)).cast("double").alias("n_results"),
        F.coalesce(F.col("n_out_of_spec"), F.lit(0)).cast("double").alias("n_out_of_spec"),
        F.coalesce(F.col("n_out_of_spec") / F.col("n_results"), F.lit(0.0)).cast("double").alias("share_out_of_spec"),
        F.coalesce(F.col("n_unjudged"), F.lit(0)).cast("double").alias("n_unjudged"),
        F.coalesce(F.col("mean_abs_deviation"), F.lit(0.0)).alias("mean_abs_deviation"),
        F.coalesce(F.col("max_abs_deviation"), F.lit(0.0)).alias("max_abs_deviation"),
        F.log1p(F.greatest(F.coalesce(F.col("lot_quantity"), F.lit(0)), F.lit(0)).cast("double")).alias(
            "log_lot_quantity"
        ),
    )


def lot_rejection_scores(dim_lot: DataFrame, results: DataFrame, train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Train on decided lots created before ``train_before``; score every decided lot from then on."""
    spark, path = dim_lot.sparkSession, work_folder(dim_lot.sparkSession, "lot-features")
    lot_features(dim_lot, results).write.parquet(path)  # the scaler, the fit and the scoring each read them
    feats = spark.read.parquet(path)
    cutoff = date_lit(train_before)
    train = feats.filter(F.col("lot_creation_date") < cutoff)
    score = feats.filter(F.col("lot_creation_date") >= cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "inspection_lot_number",
        vector_to_array(F.col("probability"))[1].cast("double").alias("reject_probability"),
    )
