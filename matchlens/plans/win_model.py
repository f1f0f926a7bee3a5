"""A win model over hero picks, its hold-out evaluation and scoring.

Each match with a lobby and a decided winner is a training row: label 1 when
radiant won, and one feature per hero: +1 picked by radiant, -1 by dire, 0
otherwise. The model is logistic regression fitted by Spark MLlib with

    mean log loss + (lambda / 2) * sum(w_h ** 2),   intercept not penalised,

(``elasticNetParam = 0``, ``standardization = False``), which has a unique
optimum. Training is distributed (L-BFGS over ``treeAggregate``) and reads its
rows many times. So feature vectors are sparse: with ten picks of 116 heroes they take
a seventh of the memory. Callers store them first, so the wide match rows are read once. The
fitted weights are small (one per hero) and are saved as a Parquet table that
scoring jobs load.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.codes import DIRE, DIRE_CODE, RADIANT, RADIANT_CODE
from matchlens.operators.reshape import pack_columns
from matchlens.plans.outcomes import match_outcomes
from matchlens.plans.tables import GameTables

REG_PARAM = 0.001
INTERCEPT = "(intercept)"
HOLD_OUT_MODULUS = 5


def _sign(cell: Column) -> Column:
    return F.when(cell == RADIANT_CODE, 1.0).when(cell == DIRE_CODE, -1.0).otherwise(0.0)


def feature_rows(tables: GameTables, rows: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Matches with a lobby: ``keep`` columns, winner, label (radiant won) and ``features``."""
    o = match_outcomes(tables, matches=rows, keep=keep).where(F.col("has_details"))
    rows = o.select(
        *keep,
        "winner",
        (F.col("winner") == F.lit(RADIANT)).cast("double").alias("label"),
        array_to_vector(F.transform(pack_columns(tables.hero_names), _sign)).alias("__dense"),
    )
    sized = VectorSizeHint(inputCol="__dense", size=len(tables.hero_names), handleInvalid="optimistic").transform(rows)
    # The assembler gives a vector the smaller of its two forms.
    return VectorAssembler(inputCols=["__dense"], outputCol="features").transform(sized).drop("__dense")


def decided(rows: DataFrame) -> DataFrame:
    """Training rows: draws are left out."""
    return rows.where(F.col("winner").isin(RADIANT, DIRE))


def fit(train: DataFrame, reg_param: float = REG_PARAM) -> LogisticRegressionModel:
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    return lr.fit(train)


def weights_table(spark: SparkSession, model: LogisticRegressionModel, hero_names: list[str]) -> DataFrame:
    """(term, weight): one row per hero plus the intercept."""
    coef = model.coefficients.toArray().tolist()
    rows = [(h, float(w)) for h, w in zip(hero_names, coef)] + [(INTERCEPT, float(model.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def save_weights(weights: DataFrame, path: str, overwrite: bool = False) -> None:
    weights.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def save_model(model: LogisticRegressionModel, path: str, overwrite: bool = False) -> None:
    """Save the fitted model with Spark ML persistence for scoring jobs."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def probability(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``p``: the model's probability that radiant wins."""
    scored = model.transform(rows)
    return scored.withColumn("p", vector_to_array("probability").getItem(1))


def evaluate(scored: DataFrame) -> DataFrame:
    """One row: test size, mean log loss, accuracy at 0.5 and ROC AUC (ties count half)."""
    p = F.greatest(F.least(F.col("p"), F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_matches"),
        F.avg(loss).alias("log_loss"),
        F.avg(((F.col("p") >= 0.5) == (F.col("label") == 1.0)).cast("double")).alias("accuracy"),
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)
    return metrics.select("test_matches", "log_loss", "accuracy", F.lit(auc).cast("double").alias("auc"))
