"""Model jobs of the valuation preset: splits, baselines, single fits, penalty
selection, leaderboards, fold stability, the forest search and its refit,
saving and reloading, importances and the cross-fitted underpaid ranking.

All jobs start from the prepared dataset (``dataset.model_data``): the
training table written once per application, its stable row ids, and the
encoded features. The forest fitted on the holdout train part is saved once per
application as a model bundle, which the scoring jobs load.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelval import schemas as S
from panelval.config import run_folder, work_root
from panelval.models.baselines import MeanBaseline, MedianBaseline
from panelval.models.ensembles import SharedRows, TreeModel, fit_together
from panelval.models.bundle import ValuationModel, load_model
from panelval.models.linear import LassoCV, LeastSquares, RidgeLOO
from panelval.models.metrics import metrics_dict, regression_metrics
from panelval.models.selection import (
    SEARCH_SPACE, ForestSettings, boosting_regressor, candidate_models, cv_scores, ensemble_fold_scores, fit, fold_scores,
    holdout_scores, layout_partitions, random_search, settings_of,
)
from panelval.models.trees import assembled, decision_tree, stable_input
from panelval.operators.encoding import one_hot, one_hot_long
from panelval.operators.ordering import fold_of
from panelval.operators.splits import (
    kfold_contiguous, kfold_shuffled, kfold_shuffled_many, train_test_split,
)
from panelval.plans.dataset import CONTENT, ROW_ID, ModelData, model_data, read_training_table

SEED = 42
PREDICTION_VIEW = ("PLAYER_ID", "year", S.LABEL, "prediction")
STABILITY_KS = (3, 5, 7, 10)


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def split_rows(md: ModelData) -> DataFrame:
    """Encoded rows with ``is_test``: the seeded 80/20 holdout that all comparisons share."""
    key = ("split", SEED)
    if key not in md.extras:
        md.extras[key] = md.keep_if_small(md.encode(_holdout(md)))
    return md.extras[key]


def _holdout(md: ModelData) -> DataFrame:
    """The stored rows with ``is_test``."""
    key = ("holdout", SEED)
    if key not in md.extras:
        md.extras[key] = train_test_split(md.rows, CONTENT, 0.2, SEED, ROW_ID)
    return md.extras[key]


# ---------------------------------------------------------------- encodings and splits

def category_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form one-hot indicators per training row; the vocabulary is saved with the data."""
    md = model_data(spark, base_dir)
    names = [(c, k, v) for c, values in md.vocabulary.items() for k, v in enumerate(values)]
    spark.createDataFrame(names, "category string, position int, value string").write.mode("ignore").parquet(
        md.folder + "/vocabulary")
    return one_hot_long(md.rows, md.vocabulary, ROW_ID)


def holdout_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded, exactly sized 80/20 assignment of training rows."""
    return train_test_split(model_data(spark, base_dir).rows, CONTENT, 0.2, SEED, ROW_ID, keep=[ROW_ID])


def contiguous_folds(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    """Seven consecutive folds in player-id order."""
    t = model_data(spark, base_dir).rows
    return kfold_contiguous(t, k, ROW_ID).select(ROW_ID, "PLAYER_ID", "year", "fold")


def shuffled_folds(spark: SparkSession, base_dir: str, ks=STABILITY_KS) -> DataFrame:
    """Seeded shuffled folds for each k, in long form (one row per row and k)."""
    many = kfold_shuffled_many(model_data(spark, base_dir).rows, CONTENT, ks, SEED, ROW_ID, keep=[ROW_ID])
    cols = [F.struct(F.lit(k).cast("int").alias("k"), F.col(f"fold_{k}").alias("fold")) for k in ks]
    return (many.select(ROW_ID, F.explode(F.array(*cols)).alias("kf"))
            .select(ROW_ID, "kf.k", "kf.fold"))


# ---------------------------------------------------------------- single fits on all rows

def _predict_all(est, md: ModelData) -> DataFrame:
    model = fit(est, md.encoded)
    return model.transform(md.encoded).select(*PREDICTION_VIEW)


def mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean salary ratio of all training rows, predicted for every row."""
    return _predict_all(MeanBaseline(labelCol=S.LABEL), model_data(spark, base_dir))


def median_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact median salary ratio, predicted for every row."""
    return _predict_all(MedianBaseline(labelCol=S.LABEL), model_data(spark, base_dir))


def approx_median_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-pass approximate median salary ratio, predicted for every row."""
    return _predict_all(MedianBaseline(labelCol=S.LABEL, approx=True), model_data(spark, base_dir))


def baseline_error_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """R2, RMSE and MAE of the overall-mean baseline within each signing year."""
    md = model_data(spark, base_dir)
    pred = fit(MeanBaseline(labelCol=S.LABEL), md.encoded).transform(md.encoded)
    return regression_metrics(pred, S.LABEL, "prediction", by=["year"]).orderBy("year")


def least_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares with an intercept on all rows; fitted values for every row."""
    md = model_data(spark, base_dir)
    return _predict_all(LeastSquares(featureCols=md.features, labelCol=S.LABEL), md)


def ridge_penalties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact leave-one-out MSE of ridge for seven penalties; the smallest is chosen."""
    md = model_data(spark, base_dir)
    alphas, loo, _ = RidgeLOO(featureCols=md.features, labelCol=S.LABEL).loo_table(md.encoded)
    best = min(range(len(alphas)), key=lambda i: (loo[i], alphas[i]))
    rows = [(float(a), float(v), i == best) for i, (a, v) in enumerate(zip(alphas, loo))]
    return spark.createDataFrame(rows, "alpha double, loo_mse double, chosen boolean")


def lasso_path(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-fold contiguous CV error along a 100-value lasso path; the smallest is chosen."""
    md = model_data(spark, base_dir)
    n = md.encoded.count()
    df = md.encoded.withColumn("lasso_fold", fold_of(F.col(ROW_ID), F.lit(n), k))
    alphas, mse, _ = LassoCV(featureCols=md.features, labelCol=S.LABEL).path_table(df)
    best = int(np.argmin(mse))
    rows = [(float(a), float(v), i == best) for i, (a, v) in enumerate(zip(alphas, mse))]
    return spark.createDataFrame(rows, "alpha double, mse double, chosen boolean")


def single_tree(spark: SparkSession, base_dir: str, max_depth: int = 8) -> DataFrame:
    """One squared-error regression tree of depth ``max_depth`` on all rows."""
    md = model_data(spark, base_dir)
    parts = layout_partitions(md.rows.count())
    laid_out = md.encode(stable_input(md.rows, ROW_ID, parts))
    model = assembled(md.features, decision_tree(S.LABEL, max_depth, SEED)).fit(md.keep_if_small(laid_out))
    laid_out.unpersist()
    return model.transform(md.encoded).select(*PREDICTION_VIEW)


def forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """300 fully grown bagged trees, all features per split, seed 42, on all rows."""
    md = model_data(spark, base_dir)
    return _predict_all(ForestSettings().regressor(md.features, S.LABEL, SEED), md)


def boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """300 boosted depth-6 trees, rate 0.1, 0.8 row and feature sampling, seed 42."""
    md = model_data(spark, base_dir)
    return _predict_all(boosting_regressor(md.features, S.LABEL), md)


# ---------------------------------------------------------------- comparisons

def holdout_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven regressors fitted on the 80% part and scored on the held-out 20%."""
    md = model_data(spark, base_dir)
    models = candidate_models(md.features, S.LABEL, ROW_ID)
    fit_holdout_models(md, ["boosting", "forest"])
    models |= {"RandomForest": _Holdout(md, "forest"), "XGBoost": _Holdout(md, "boosting")}
    return holdout_scores(models, split_rows(md), S.LABEL)


def cv_board(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    """Seven-fold contiguous cross-validated R2 of the seven regressors."""
    md = model_data(spark, base_dir)
    n = md.encoded.count()
    df = md.keep_if_small(md.encoded.withColumn("fold", fold_of(F.col(ROW_ID), F.lit(n), k)))
    return cv_scores(candidate_models(md.features, S.LABEL, ROW_ID), df, S.LABEL, "fold", k)


def stability(spark: SparkSession, base_dir: str, ks=STABILITY_KS) -> DataFrame:
    """Mean and population spread of fold R2 of the forest and boosting for each k."""
    md = model_data(spark, base_dir)
    df = md.keep_if_small(md.encode(kfold_shuffled_many(md.rows, CONTENT, ks, SEED, ROW_ID)))
    models = {"RandomForest": ForestSettings().regressor(md.features, S.LABEL, SEED),
              "XGBoost": boosting_regressor(md.features, S.LABEL)}
    cases = [(name, k) for name in models for k in ks]
    if SharedRows.fits(df.count(), len(md.features)):
        shared = SharedRows(df, md.features, S.LABEL, ROW_ID, [f"fold_{k}" for k in ks])
        found = iter(ensemble_fold_scores(shared, [(models[name].ensemble, f"fold_{k}", f) for name, k in cases for f in range(k)]))
        scores = {case: [next(found) for _ in range(case[1])] for case in cases}
    else:
        scores = {(name, k): fold_scores(models[name], df, S.LABEL, f"fold_{k}", k) for name, k in cases}
    rows = [(name, int(k), float(np.mean(s)), float(np.std(s))) for (name, k), s in scores.items()]
    return spark.createDataFrame(rows, "Model string, k int, Mean_R2 double, Std_R2 double")


def _search_folder(spark: SparkSession, md: ModelData, n_iter: int, k: int) -> str:
    """A stable folder per input data, search space and seed, so a restarted search finds its own scores."""
    tag = hashlib.sha256(repr((md.fingerprint, SEARCH_SPACE, SEED, n_iter, k)).encode()).hexdigest()[:24]
    return os.path.join(work_root(spark), "forest_search", tag)


def forest_search(spark: SparkSession, base_dir: str, n_iter: int = 50, k: int = 7) -> DataFrame:
    """Random search of 50 forest settings by mean R2 over 7 shuffled folds."""
    md = model_data(spark, base_dir)
    key = ("search", n_iter, k)
    if key not in md.extras:
        df = md.keep_if_small(md.encode(kfold_shuffled(md.rows, CONTENT, k, SEED, ROW_ID, out="fold")))
        folder = _search_folder(spark, md, n_iter, k)
        table = random_search(df, md.features, S.LABEL, "fold", k, folder, n_iter, SEED)
        md.extras[key] = _persist(table)
    return md.extras[key]


def refit_best(spark: SparkSession, base_dir: str, n_iter: int = 50, k: int = 7) -> DataFrame:
    """Refit the searched winner on all rows, save it with its scoring context, report in-sample errors."""
    md = model_data(spark, base_dir)
    table = forest_search(spark, base_dir, n_iter, k)
    best = table.where("is_best").first()["candidate"]
    settings = settings_of(table, best)
    model = fit(settings.regressor(md.features, S.LABEL, SEED), md.encoded)
    bundle = ValuationModel(model, md.features, md.vocabulary, md.age_median, md.means(),
                            S.LABEL, f"forest_candidate_{best}")
    path = run_folder(spark, "valuation_model") + "/model"
    bundle.save(path)
    md.extras["refit_model_path"] = path
    m = metrics_dict(model.transform(md.encoded), S.LABEL)
    return spark.createDataFrame([(int(best), int(m["rows"]), m["RMSE"], m["MAE"])],
                                 "candidate int, rows bigint, RMSE double, MAE double")


# ---------------------------------------------------------------- the saved holdout model

SAVED_MODELS = {
    "boosting": lambda features: boosting_regressor(features, S.LABEL),
    "forest": lambda features: ForestSettings().regressor(features, S.LABEL, SEED),
}


class _Holdout:
    """Stands in for a tree estimator: fitting returns the model fitted on the holdout train part."""

    def __init__(self, md: ModelData, kind: str):
        self.md, self.kind = md, kind

    def fit(self, df: DataFrame):
        return holdout_model(self.md, self.kind)


def holdout_model(md: ModelData, kind: str = "forest"):
    """The model of ``kind`` fitted on the 80% part, once per application."""
    fit_holdout_models(md, [kind])
    return md.extras["holdout_model", kind]


def fit_holdout_models(md: ModelData, kinds: list[str]) -> None:
    """Fit those that this application has not fitted yet, side by side."""
    missing = {kind: SAVED_MODELS[kind](md.features) for kind in kinds if ("holdout_model", kind) not in md.extras}
    if missing:
        found = fit_together(missing, split_rows(md).where(~F.col("is_test")))
        md.extras |= {("holdout_model", kind): model for kind, model in found.items()}


def saved_model_path(md: ModelData, kind: str = "forest") -> str:
    """Folder of the saved holdout model with everything that scoring needs; written once per application."""
    key = ("saved_model_path", kind)
    if key not in md.extras:
        path = run_folder(md.table.sparkSession, f"holdout_{kind}") + "/model"
        ValuationModel(holdout_model(md, kind), md.features, md.vocabulary, md.age_median, md.means(), S.LABEL,
                       f"holdout_{kind}").save(path)
        md.extras[key] = path
    return md.extras[key]


def saved_model(spark: SparkSession, base_dir: str, kind: str = "forest") -> ValuationModel:
    """The saved valuation model of ``base_dir``, loaded from its folder."""
    return load_model(spark, saved_model_path(model_data(spark, base_dir), kind))


def compare_reloaded(md: ModelData, fitted, path: str) -> DataFrame:
    """Predictions of ``fitted`` and of the bundle at ``path``, loaded in a new session, for every training row.

    The second prediction uses nothing but the saved files and the training table.
    """
    spark = md.table.sparkSession
    before = fitted.transform(md.encoded).select(F.col(ROW_ID).alias("row_number"),
                                                 F.col("prediction").alias("prediction_before"))
    fresh = spark.newSession()
    bundle = load_model(fresh, path)
    rows = one_hot(read_training_table(fresh, md.folder), bundle.vocabulary)
    after = bundle.model.transform(rows).select(F.col(ROW_ID).alias("row_number"),
                                                F.col("prediction").alias("prediction_after"))
    reloaded = spark.read.parquet(_write(after, "reloaded_predictions"))
    return before.join(reloaded, "row_number").orderBy("row_number")


def save_reload(spark: SparkSession, base_dir: str, kind: str = "forest") -> DataFrame:
    """Score every training row with the fitted model and with its saved copy loaded in a new session."""
    md = model_data(spark, base_dir)
    return compare_reloaded(md, holdout_model(md, kind), saved_model_path(md, kind))


def _write(df: DataFrame, name: str) -> str:
    path = run_folder(df.sparkSession, name) + "/" + name
    df.write.parquet(path)
    return path


def importances(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest impurity importance in the holdout forest."""
    md = model_data(spark, base_dir)
    model = holdout_model(md, "forest")
    if isinstance(model, TreeModel):
        df = model.importances(spark)
    else:
        rows = [(f, float(v)) for f, v in zip(md.features, model.stages[-1].featureImportances.toArray())]
        df = spark.createDataFrame(rows, "Feature string, Importance double")
    return df.orderBy(F.desc("Importance"), "Feature").limit(k)


def underpaid(spark: SparkSession, base_dir: str, k: int = 7, top: int = 100) -> DataFrame:
    """Contracts whose signed share falls furthest below a cross-fitted forest's prediction."""
    md = model_data(spark, base_dir)
    df = md.keep_if_small(md.encode(kfold_shuffled(md.rows, CONTENT, k, SEED, ROW_ID, out="fold")))
    est = ForestSettings().regressor(md.features, S.LABEL, SEED)
    if SharedRows.fits(df.count(), len(md.features)):
        shared = SharedRows(df, md.features, S.LABEL, ROW_ID, ["fold"])
        held = shared.predict_others([(est.ensemble, *shared.except_for("fold", f)) for f in range(k)])
        predicted = held.select(F.col("key").alias(ROW_ID), "prediction")
    else:
        parts = [fit(est, df.where(F.col("fold") != f)).transform(df.where(F.col("fold") == f)).select(ROW_ID, "prediction")
                 for f in range(k)]
        predicted = reduce(DataFrame.unionByName, parts)
    predicted = spark.read.parquet(_write(predicted, "cross_fitted"))
    gaps = (md.table.join(predicted, ROW_ID)
            .select("PLAYER_ID", "PLAYER", "year", "AAV", S.LABEL, F.col("prediction").alias("predicted_ratio"))
            .withColumn("gap", F.col("predicted_ratio") - F.col(S.LABEL)))
    return gaps.orderBy(F.desc("gap"), "PLAYER_ID", "year").limit(top)


__all__ = [name for name in dir() if not name.startswith("_")]
