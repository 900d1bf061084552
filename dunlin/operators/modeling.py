"""A response classifier on the lead features (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["age", "previously_insured", "vehicle_age", "vehicle_damage", "annual_premium"]


def model_inputs(df: DataFrame) -> DataFrame:
    """Numeric inputs with NULLs kept as information: each feature gets a missing flag and
    a sentinel value, so no row is dropped."""
    cols = []
    for c in FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"{c}_v"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    return df.select("*", *cols)


def score_holdout(feats: DataFrame, model_dir: str, seed: int = 7) -> DataFrame:
    """Train on id mod 5 != 0, save the model, score id mod 5 = 0 with P(label = 1)."""
    data = model_inputs(feats)
    inputs = [f"{c}_v" for c in FEATURES] + [f"{c}_missing" for c in FEATURES]
    train = data.filter((F.col("id") % 5 != 0) & F.col("label").isNotNull())
    test = data.filter(F.col("id") % 5 == 0)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                            GBTClassifier(featuresCol="features", labelCol="_y", maxDepth=4, maxIter=30, seed=seed)])
    model = pipe.fit(train.withColumn("_y", F.col("label").cast("double")))
    model.write().overwrite().save(model_dir)
    scored = model.transform(test)
    return scored.select("id", vector_to_array("probability")[1].alias("score"))
