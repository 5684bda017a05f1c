"""Models trained with Spark ML on curated player rows.

All training is distributed (MLlib estimators over DataFrames); only fitted parameters, whose
size does not depend on the number of rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def least_squares(df: DataFrame, label: str, features: Sequence[str]) -> list[tuple[str, float]]:
    """Ordinary least squares of ``label`` on ``features`` (with intercept) over complete rows.

    Solved through the normal equations, which Spark accumulates in one distributed pass.
    """
    rows = _complete(df, [label, *features]).select(F.col(label).cast("double").alias("label"), *features)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True).fit(assembled)
    return [("intercept", float(model.intercept))] + [
        (c, float(v)) for c, v in zip(features, model.coefficients.toArray())
    ]


def value_model(train: DataFrame, features: Sequence[str], label: str = "value_eur", seed: int = 7):
    """Gradient-boosted trees on log(1 + value); returns the fitted pipeline."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="_log_label", maxIter=40, maxDepth=5, seed=seed)
    prepared = train.withColumn("_log_label", F.log1p(F.col(label).cast("double")))
    return Pipeline(stages=[assembler, gbt]).fit(prepared)


def predict_value(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("predicted_value_eur", F.expm1(F.col("prediction"))).drop("features", "prediction")


def value_model_quality(model, test: DataFrame, label: str = "value_eur") -> dict[str, float]:
    scored = model.transform(test.withColumn("_log_label", F.log1p(F.col(label).cast("double"))))
    ev = RegressionEvaluator(labelCol="_log_label", predictionCol="prediction")
    return {"r2_log": ev.setMetricName("r2").evaluate(scored), "rmse_log": ev.setMetricName("rmse").evaluate(scored)}


def position_model(train: DataFrame, features: Sequence[str], label: str = "team_position", seed: int = 7):
    """Random forest over skill ratings predicting ``label``; returns the fitted pipeline."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="_label", numTrees=40, maxDepth=10, seed=seed)
    fitted = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_position", labels=labels)
    return fitted, back


def predict_position(model, rows: DataFrame) -> DataFrame:
    fitted, back = model
    assembled = fitted.stages[1].transform(rows)
    predicted = fitted.stages[2].transform(assembled)
    return back.transform(predicted).drop("features", "rawPrediction", "probability", "prediction")


def position_accuracy(model, test: DataFrame, label: str = "team_position") -> float:
    fitted, _ = model
    scored = fitted.transform(test)
    return MulticlassClassificationEvaluator(labelCol="_label", predictionCol="prediction",
                                             metricName="accuracy").evaluate(scored)


def style_clusters(rows: DataFrame, features: Sequence[str], k: int = 8, seed: int = 7) -> DataFrame:
    """``rows`` with the column ``cluster``: k-means on standardised skill profiles.

    Every row gets one: a missing skill counts as the average one, and a skill that nobody has tells nothing.
    """
    averages = rows.agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in features)).first()
    filled = {f"_skill_{c}": F.coalesce(F.col(c).cast("double"), F.lit(averages[c])) for c in features}
    assembler = VectorAssembler(inputCols=list(filled), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_profile", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_profile", predictionCol="cluster", k=k, seed=seed, maxIter=40)
    profiles = rows.withColumns(filled)
    return Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles).transform(profiles).drop("_raw", "_profile", *filled)
