"""Model training on the labelled examples: least squares from moments, MLlib learners.

Every learner trains on folds 1 and 2 and predicts fold 0.  Features are the eleven
analytes plus ``is_red``.  When the session names a tracking folder
(``cellarlab.tracking.dir``) each fit logs a run and, where asked, registers a version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import (LinearSVC, LogisticRegression, MultilayerPerceptronClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..operators.linear import Moments, linear_expr, merge, moments_by, ols
from ..sources.tracking import log_run, register_version, tracking_dir
from .examples import Lab

TERMS = ANALYTES + ["is_red"]


def with_is_red(df: DataFrame) -> DataFrame:
    return df.withColumn("is_red", (F.col("color") == "red").cast("double"))


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]
    n_train: int
    mean_label: float | None = None

    def expr(self):
        return linear_expr(self.intercept, self.weights)

    def rows(self) -> list[tuple[str, float, int]]:
        return [("intercept", self.intercept, self.n_train)] + [(t, w, self.n_train) for t, w in self.weights.items()]


def fit_ols(train: DataFrame, features: list[str] = TERMS, label: str = "quality", ridge: float = 0.0,
            standardize: bool = False) -> LinearModel:
    """Least squares (optionally ridge) of ``label`` on an intercept and ``features``."""
    m = moments_by(train, features + [label])[()]
    b, w = ols(m, features, label, ridge, standardize)
    return LinearModel(b, dict(zip(features, w)), m.n, float(m.mean[m.index(label)]))


def linear_quality_model(examples: DataFrame) -> LinearModel:
    return fit_ols(with_is_red(examples).where(F.col("fold") != 0))


def holdout_scores(examples: DataFrame, model: LinearModel | None = None) -> DataFrame:
    """Fold 0 rows with the linear model's ``prediction``."""
    model = model or linear_quality_model(examples)
    return with_is_red(examples).where(F.col("fold") == 0).withColumn("prediction", model.expr())


def coefficient_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(model.rows(), "term string, coefficient double, n_train bigint")


def _log(spark, run_name, params, metrics, model_name=None, coefficients=None, pipeline=None):
    root = tracking_dir(spark)
    if not root:
        return None
    run_id = log_run(spark, root, run_name, params, metrics)
    if model_name:
        register_version(spark, root, model_name, run_id, coefficients, pipeline)
    return run_id


def _holdout_regression_metrics(pred: DataFrame, label: str = "quality", p: str = "prediction") -> dict:
    e = F.col(p) - F.col(label)
    r = pred.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")).first()
    return {"mae": r["mae"], "rmse": r["rmse"]}


def fit_linear_quality(spark: SparkSession, base: str) -> DataFrame:
    ex = Lab(spark, base).examples
    model = linear_quality_model(ex)
    coef = coefficient_frame(spark, model)
    if tracking_dir(spark):
        metrics = _holdout_regression_metrics(holdout_scores(ex, model))
        _log(spark, "linear_quality", {"model_type": "ols", "reg_param": 0.0, "features": ",".join(TERMS)},
             metrics, "wine-quality", coef)
    return coef


# ---------------------------------------------------------------- MLlib learners

def _split(spark: SparkSession, base: str):
    ex = with_is_red(Lab(spark, base).examples).withColumn("good", (F.col("quality") >= 7).cast("int"))
    train = ex.where(F.col("fold") != 0).persist()
    test = ex.where(F.col("fold") == 0)
    return train, test


def _assembler(scale: bool = False):
    stages = [VectorAssembler(inputCols=TERMS, outputCol="raw" if scale else "features")]
    if scale:
        stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True))
    return stages


def _binary_output(pred: DataFrame) -> DataFrame:
    prob = vector_to_array("probability")[1]
    return pred.select("sample_id", prob.alias("probability"),
                       (prob >= 0.5).cast("int").alias("predicted"), "good")


def _accuracy(df: DataFrame) -> float:
    return df.agg(F.avg((F.col("predicted") == F.col("good")).cast("double"))).first()[0]


def fit_good_wine_logistic(spark: SparkSession, base: str, reg_param: float = 0.0, max_iter: int = 100) -> DataFrame:
    train, test = _split(spark, base)
    lr = LogisticRegression(featuresCol="features", labelCol="good", regParam=reg_param, maxIter=max_iter)
    model = Pipeline(stages=_assembler() + [lr]).fit(train)
    train.unpersist()
    out = _binary_output(model.transform(test))
    if tracking_dir(spark):
        _log(spark, "good_wine_logistic", {"model_type": "logistic", "reg_param": reg_param}, {"accuracy": _accuracy(out)})
    return out


def fit_good_wine_svm(spark: SparkSession, base: str, reg_param: float = 0.01, max_iter: int = 100) -> DataFrame:
    train, test = _split(spark, base)
    svc = LinearSVC(featuresCol="features", labelCol="good", regParam=reg_param, maxIter=max_iter)
    model = Pipeline(stages=_assembler() + [svc]).fit(train)
    train.unpersist()
    margin = vector_to_array("rawPrediction")[1]
    out = model.transform(test).select("sample_id", margin.alias("margin"),
                                       (margin > 0).cast("int").alias("predicted"), "good")
    if tracking_dir(spark):
        _log(spark, "good_wine_svm", {"model_type": "linear_svc", "reg_param": reg_param}, {"accuracy": _accuracy(out)})
    return out


def fit_good_wine_mlp(spark: SparkSession, base: str, hidden: tuple[int, ...] = (8,), seed: int = 11,
                      max_iter: int = 200) -> DataFrame:
    """Feed-forward network on features standardized with training-fold statistics."""
    train, test = _split(spark, base)
    layers = [len(TERMS), *hidden, 2]
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="good", layers=layers, seed=seed,
                                         maxIter=max_iter)
    model = Pipeline(stages=_assembler(scale=True) + [mlp]).fit(train)
    train.unpersist()
    out = _binary_output(model.transform(test))
    if tracking_dir(spark):
        _log(spark, "good_wine_mlp", {"model_type": "mlp", "layers": ",".join(map(str, layers)), "seed": seed},
             {"accuracy": _accuracy(out)})
    return out


def forest(num_trees: int = 50, max_depth: int = 6, seed: int = 5) -> Pipeline:
    return Pipeline(stages=_assembler() + [RandomForestRegressor(
        featuresCol="features", labelCol="quality", numTrees=num_trees, maxDepth=max_depth, seed=seed)])


def boosted_trees(max_iter: int = 50, max_depth: int = 4, step_size: float = 0.1, seed: int = 5) -> Pipeline:
    return Pipeline(stages=_assembler() + [GBTRegressor(
        featuresCol="features", labelCol="quality", maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed)])


def fit_quality_forest(spark: SparkSession, base: str, num_trees: int = 50, max_depth: int = 6,
                       seed: int = 5) -> DataFrame:
    train, test = _split(spark, base)
    model = forest(num_trees, max_depth, seed).fit(train)
    train.unpersist()
    out = model.transform(test).select("sample_id", "prediction", "quality")
    if tracking_dir(spark):
        _log(spark, "quality_forest", {"model_type": "random_forest", "num_trees": num_trees,
                                       "max_depth": max_depth, "seed": seed},
             _holdout_regression_metrics(out), "wine-quality", pipeline=model)
    return out


def fit_quality_gbt(spark: SparkSession, base: str, max_iter: int = 50, max_depth: int = 4, step_size: float = 0.1,
                    seed: int = 5) -> DataFrame:
    train, test = _split(spark, base)
    model = boosted_trees(max_iter, max_depth, step_size, seed).fit(train)
    train.unpersist()
    out = model.transform(test).select("sample_id", "prediction", "quality")
    if tracking_dir(spark):
        _log(spark, "quality_gbt", {"model_type": "gbt", "max_iter": max_iter, "max_depth": max_depth,
                                    "step_size": step_size, "seed": seed}, _holdout_regression_metrics(out))
    return out


def multiclass_grade_classifier(spark: SparkSession, base: str, reg_param: float = 0.0, max_iter: int = 100) -> DataFrame:
    """Multinomial logistic regression of the rounded grade; predicts only grades seen in training.

    MLlib indexes classes 0..max label, so grades absent from training get no
    probability mass worth predicting; the prediction is the most probable seen grade.
    """
    train, test = _split(spark, base)
    grade = F.floor(F.col("quality") + 0.5).cast("int")
    train = train.withColumn("grade", grade)
    seen = sorted(r[0] for r in train.select("grade").distinct().collect())
    index = {g: i for i, g in enumerate(seen)}
    mapping = F.create_map(*[x for g, i in index.items() for x in (F.lit(g), F.lit(float(i)))])
    train = train.withColumn("label", mapping[F.col("grade")])
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=reg_param,
                            maxIter=max_iter)
    model = Pipeline(stages=_assembler() + [lr]).fit(train)
    train.unpersist()
    back = F.array(*[F.lit(g) for g in seen])
    pred = model.transform(test.withColumn("grade", grade))
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    out = pred.select("sample_id", F.get(back, idx).alias("predicted_grade"), F.get(probs, idx).alias("probability"),
                      "grade")
    if tracking_dir(spark):
        acc = out.agg(F.avg((F.col("predicted_grade") == F.col("grade")).cast("double"))).first()[0]
        _log(spark, "grade_multinomial", {"model_type": "multinomial_logistic", "reg_param": reg_param},
             {"accuracy": acc})
    return out
