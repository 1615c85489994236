"""Demand forecasting and failure-risk models on MLlib.

Each model is one ``PipelineModel``: a SQL stage that fills nulls with the
training mode or median, one-hot encoding of training categories (unseen ones
encode as zeros), vector assembly and the estimator. Saving the pipeline saves
the fill values and categories with it; metadata and metrics go beside it.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.plans.features import CATEGORICAL, imputation_values, usable_features


def _quote(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feature_plan(train: DataFrame, candidates: list[str], categorical=CATEGORICAL):
    """Usable features (in candidate order) and their fill values from training rows."""
    usable_df = usable_features(train, candidates, categorical)
    usable = [r["feature"] for r in usable_df.orderBy("position").collect() if r["usable"]]
    fills = {r["feature"]: (r["kind"], r["fill_value"]) for r in imputation_values(train, usable, categorical).collect()}
    return usable, fills


def preprocessing_stages(usable: list[str], fills: dict, categorical=CATEGORICAL, output: str = "features"):
    """Stages that impute, one-hot encode categories and assemble the vector.

    The indexer puts unseen categories in an extra last bucket, which the
    encoder drops, so an unseen category encodes as all zeros.
    """
    exprs = []
    for c in usable:
        kind, value = fills[c]
        lit = _quote(value) if kind == "categorical" else f"CAST({value} AS DOUBLE)"
        target = "STRING" if kind == "categorical" else "DOUBLE"
        exprs.append(f"coalesce(CAST(`{c}` AS {target}), {lit}) AS `{c}__filled`")
    stages = [SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")] if exprs else []
    cats = [c for c in usable if c in categorical]
    nums = [c for c in usable if c not in categorical]
    if cats:
        stages.append(
            StringIndexer(
                inputCols=[f"{c}__filled" for c in cats], outputCols=[f"{c}__idx" for c in cats],
                handleInvalid="keep", stringOrderType="alphabetAsc",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__ohe" for c in cats], dropLast=True,
            )
        )
    inputs = [f"{c}__ohe" for c in cats] + [f"{c}__filled" for c in nums]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep"))
    return stages


def fit_preprocessing(train: DataFrame, usable, fills, categorical=CATEGORICAL) -> PipelineModel:
    return Pipeline(stages=preprocessing_stages(usable, fills, categorical)).fit(train)


def feature_vectors(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(df).select(*keep, vector_to_array("features").alias("features"))


# --------------------------------------------------------------- failure


TRAINING_PARTITIONS = 8


def placed_rows(train: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Training rows in a fixed place and order, so that the same rows always give the same model."""
    keys = [c for c in ("station_id", "state", "metric_date") if c in train.columns]
    return train.repartition(partitions, *keys).sortWithinPartitions(*keys)


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Weight n / (2 x class count) per row, as a column ``_weight``."""
    g = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")).first()
    n, pos = int(g["n"]), int(g["pos"])
    neg = n - pos
    w_pos = n / (2.0 * pos) if pos else 0.0
    w_neg = n / (2.0 * neg) if neg else 0.0
    return train.withColumn("_weight", F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg))), n


def train_failure_model(rows: DataFrame, candidates: list[str], label: str = "failure_target", max_iter: int = 2000, partitions: int = TRAINING_PARTITIONS):
    """Class-balanced logistic regression with an L2 penalty of 1/n on unscaled inputs.

    ``partitions`` fixes how many tasks each pass takes; the same number and rows give the same model.
    ``rows`` carries a ``split`` column. Returns (model, usable, fills, n_train).
    Score with the model that :func:`save_bundle` returns.
    """
    train = rows.filter(F.col("split") == "train").cache()
    usable, fills = feature_plan(train, candidates)
    weighted, n = class_weights(train, label)
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, weightCol="_weight", regParam=1.0 / n, elasticNetParam=0.0,
        standardization=False, maxIter=max_iter, fitIntercept=True, probabilityCol="_prob",
        rawPredictionCol="_raw", predictionCol="_pred",
    )
    needed = [c for c in weighted.columns if c in (*usable, "station_id", "state", "metric_date", "_weight")]
    fit_input = placed_rows(weighted.select(*needed, F.col(label).cast("double").alias(label)), partitions)
    model = Pipeline(stages=[*preprocessing_stages(usable, fills), lr]).fit(fit_input)
    train.unpersist()
    return model, usable, fills, n


def failure_scores(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Unrounded probability of failure and the flag at 0.5 or above."""
    scored = model.transform(rows)
    p = vector_to_array("_prob")[1]
    return scored.select(
        *keep,
        p.alias("predicted_failure_probability"),
        F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("predicted_failure_flag"),
    )


def classification_metrics(scored: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1, positive rate and ROC AUC on unrounded scores."""
    y = F.col(label)
    f = F.when(F.col(score) >= threshold, F.lit(1)).otherwise(F.lit(0))
    g = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(f == y).alias("agree"),
        F.count_if((f == 1) & (y == 1)).alias("tp"),
        F.count_if(f == 1).alias("fp_tp"),
        F.count_if(y == 1).alias("pos"),
    )
    auc = roc_auc(scored, label, score)
    m = g.crossJoin(auc)
    prec = F.when(F.col("fp_tp") > 0, F.col("tp") / F.col("fp_tp")).otherwise(F.lit(0.0))
    rec = F.when(F.col("pos") > 0, F.col("tp") / F.col("pos")).otherwise(F.lit(0.0))
    m = m.withColumn("_p", prec).withColumn("_r", rec)
    f1 = F.when((F.col("_p") + F.col("_r")) > 0, 2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(F.lit(0.0))
    return m.select(
        F.round(F.when(F.col("n") > 0, F.col("agree") / F.col("n")).otherwise(F.lit(0.0)), 4).alias("accuracy"),
        F.round("_p", 4).alias("precision"),
        F.round("_r", 4).alias("recall"),
        F.round(f1, 4).alias("f1"),
        F.round(F.when(F.col("n") > 0, F.col("pos") / F.col("n")).otherwise(F.lit(0.0)), 4).alias("test_positive_rate"),
        F.round("roc_auc", 4).alias("roc_auc"),
        F.col("n").cast("long").alias("test_rows"),
    )


def roc_auc(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One-row table with the exact ROC AUC (ties count half); 0.0 with one class.

    Scores are grouped, then each group's positives are credited with the
    negatives of lower score via a distributed running sum.
    """
    from voltlake.operators.keys import with_running_sum

    by_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    run = with_running_sum(by_score, ["_s"], "_neg", "_neg_below")
    return run.agg(
        F.sum("_pos").alias("P"), F.sum("_neg").alias("N"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("U"),
    ).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).otherwise(F.lit(0.0)).alias("roc_auc")
    )


def roc_auc_reference(scored: DataFrame, label: str, score: str) -> float:
    """MLlib's exact (unbinned) AUC, used as a cross-check of :func:`roc_auc`."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))


# ---------------------------------------------------------------- demand


#: Trees of the demand forest.
DEMAND_TREES = 250


def train_demand_model(rows: DataFrame, candidates: list[str], label: str = "session_count", seed: int = 42):
    """Random forest: 250 trees, depth 8, 2 rows per leaf, every feature at each split."""
    train = rows.filter(F.col("split") == "train").cache()
    usable, fills = feature_plan(train, candidates)
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="_pred", numTrees=DEMAND_TREES, maxDepth=8,
        minInstancesPerNode=2, featureSubsetStrategy="all", seed=seed,
    )
    # one row per state and day: few enough for one partition, however many sessions there are
    model = Pipeline(stages=[*preprocessing_stages(usable, fills), rf]).fit(placed_rows(train.withColumn(label, F.col(label).cast("double")), 1))
    train.unpersist()
    return model, usable, fills


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAE, RMSE and R squared on unrounded predictions, 4 places."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    g = df.agg(
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.sum((y - p) * (y - p)).alias("ss_res"),
        (F.var_pop(y) * F.count(y)).alias("ss_tot"),
        F.count(F.lit(1)).alias("n"),
    )
    r2 = F.when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot")).when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return g.select(
        F.round("mae", 4).alias("mae"), F.round("rmse", 4).alias("rmse"), F.round(r2, 4).alias("r2"),
        F.col("n").cast("long").alias("test_rows"),
    )


# ----------------------------------------------------------- persistence


def save_bundle(spark, model: PipelineModel, path: str, usable: list[str], fills: dict, target: str) -> PipelineModel:
    """Saves the pipeline with its feature list, fill values and target, and returns it as it was saved.

    A fitted model still holds on to its training session, which can't be sent
    to tasks once a query of that session is observed; the saved one doesn't.
    """
    model.write().overwrite().save(os.path.join(path, "model"))
    meta = json.dumps({"features": usable, "fills": fills, "target": target})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(os.path.join(path, "meta"))
    return load_bundle(spark, path)[0]


def save_metrics(metrics: DataFrame, path: str) -> None:
    """Saves holdout metrics beside a model."""
    metrics.coalesce(1).write.mode("overwrite").json(os.path.join(path, "metrics"))


#: Columns of the metrics that are saved beside a model.
CLASSIFICATION_METRICS = "accuracy double, precision double, recall double, f1 double, test_positive_rate double, roc_auc double, test_rows long"
REGRESSION_METRICS = "mae double, rmse double, r2 double, test_rows long"


def saved_metrics(spark, path: str, columns: str) -> DataFrame:
    """The metrics saved beside a model."""
    return spark.read.schema(columns).json(os.path.join(path, "metrics"))


def load_bundle(spark, path: str):
    """(PipelineModel, metadata dict) as saved by :func:`save_bundle`."""
    model = PipelineModel.load(os.path.join(path, "model"))
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    return model, meta
