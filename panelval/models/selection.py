"""Model comparison and tuning: the candidate set, holdout and k-fold scoring,
and a resumable random search.

Every fit is a set of distributed Spark jobs over one persisted frame; the
Python side only loops over models and folds and collects small metric rows.
Fold scores are kept per fold (``CrossValidator`` would expose only their
mean), and the random search writes each finished (candidate, fold) score to
a table so that a restarted search skips work already done.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelval.models.baselines import MeanBaseline, MedianBaseline
from panelval.models.ensembles import Boosting, Ensemble, Forest, SharedRows, TreeRegressor
from panelval.models.growing import GrowthLimits
from panelval.models.linear import LassoCV, LeastSquares, RidgeLOO
from panelval.models.metrics import metrics_dict, regression_metrics
from panelval.models.trees import (
    UNLIMITED_DEPTH, assembled, boosted_trees, random_forest, stable_input,
)

MODEL_NAMES = ("MeanBaseline", "MedianBaseline", "LinearRegression", "Ridge", "Lasso",
               "RandomForest", "XGBoost")


@dataclass
class ForestSettings:
    """Forest hyper-parameters in scikit-learn's terms (None = unlimited / all rows)."""
    num_trees: int = 300
    max_depth: int | None = None
    min_leaf: int = 1
    feature_subset: str = "all"
    row_sample: float | None = None
    min_impurity_decrease: float = 0.0
    bootstrap: bool = True

    def ensemble(self, features: int, seed: int = 42) -> Forest:
        """The same settings for trees grown on shared rows; ``features`` is their number."""
        share = {"all": 1.0, "sqrt": features ** -0.5}.get(self.feature_subset) or float(self.feature_subset)
        return Forest(self.num_trees, GrowthLimits(self.max_depth, self.min_leaf, self.min_impurity_decrease, share),
                      self.row_sample or 1.0, seed)

    def regressor(self, features: Sequence[str], label: str, seed: int = 42) -> TreeRegressor:
        """An estimator over named columns for tables of any size."""
        return TreeRegressor(self.ensemble(len(features), seed), features, label,
                             lambda df: fit(assembled(features, self.estimator(label, seed)), df))

    def estimator(self, label: str, seed: int = 42):
        """The MLlib forest for tables that are too large to share."""
        return random_forest(label, trees=self.num_trees, max_depth=self.max_depth, seed=seed,
                             feature_subset=self.feature_subset, min_leaf=self.min_leaf,
                             row_sample=self.row_sample, min_info_gain=self.min_impurity_decrease,
                             bootstrap=self.bootstrap)


def boosting_regressor(features: Sequence[str], label: str, boosting: Boosting | None = None) -> TreeRegressor:
    """Boosted trees over named columns for tables of any size."""
    b = boosting or Boosting()
    return TreeRegressor(b, features, label, lambda df: fit(assembled(features, boosted_trees(
        label, b.trees, b.rate, b.limits.max_depth, b.row_sample, b.column_sample, b.seed)), df))


def candidate_models(features: Sequence[str], label: str, order_col: str = "row_id",
                     forest: ForestSettings | None = None,
                     boosting: Boosting | None = None) -> dict[str, Estimator]:
    """The seven regressors compared by the leaderboards, by name."""
    forest = forest or ForestSettings()
    return {
        "MeanBaseline": MeanBaseline(labelCol=label),
        "MedianBaseline": MedianBaseline(labelCol=label),
        "LinearRegression": LeastSquares(featureCols=list(features), labelCol=label),
        "Ridge": RidgeLOO(featureCols=list(features), labelCol=label),
        "Lasso": LassoCV(featureCols=list(features), labelCol=label, orderCol=order_col),
        "RandomForest": forest.regressor(features, label),
        "XGBoost": boosting_regressor(features, label, boosting),
    }


PARALLEL_FITS = 5
ROWS_PER_PARTITION = 20_000
SMALL_TABLE_PARTITIONS = 4


def layout_partitions(rows: int) -> int:
    """Partitions for fitting trees on so many rows."""
    return max(SMALL_TABLE_PARTITIONS, rows // ROWS_PER_PARTITION + 1)


def fit(estimator: Estimator, df: DataFrame, key: str = "row_id", partitions: int | None = None):
    """Fit; tree pipelines first get a fixed row layout so seeded fits repeat.

    The layout follows from the number of rows alone. Every partition builds
    histograms of its own for all nodes, so few large partitions fit fastest.
    """
    if not isinstance(estimator, Pipeline):
        return estimator.fit(df)
    parts = partitions or layout_partitions(df.count())
    laid_out = stable_input(df, key, parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(laid_out)
    finally:
        laid_out.unpersist()


def holdout_scores(models: Mapping[str, Estimator], df: DataFrame, label: str,
                   test_col: str = "is_test") -> DataFrame:
    """Fit each model on rows with ``test_col`` false; R2, RMSE and MAE on the rest, best R2 first."""
    spark = df.sparkSession
    train = df.where(~F.col(test_col))
    test = df.where(F.col(test_col))
    rows = []
    for name, est in models.items():
        model = fit(est, train)
        m = metrics_dict(model.transform(test), label)
        rows.append((name, m["R2"], m["RMSE"], m["MAE"]))
    out = spark.createDataFrame(rows, "Model string, R2 double, RMSE double, MAE double")
    return out.orderBy(F.desc("R2"), "Model")


def fold_score(est: Estimator, df: DataFrame, label: str, fold_col: str, fold: int) -> float:
    """R2 on one fold of a model fitted on the other folds."""
    model = fit(est, df.where(F.col(fold_col) != fold))
    return float(metrics_dict(model.transform(df.where(F.col(fold_col) == fold)), label)["R2"])


def fold_scores(est: Estimator, df: DataFrame, label: str, fold_col: str, k: int) -> list[float]:
    """R2 on each held-out fold, in fold order."""
    return [fold_score(est, df, label, fold_col, f) for f in range(k)]


def ensemble_fold_scores(rows: SharedRows, wanted: Sequence[tuple[Ensemble, str, int]]) -> list[float]:
    """R2 of each ensemble on one fold after a fit on all others; ``wanted`` lists (ensemble, fold column, fold).

    All trees of all fits are grown in one job. Held-out rows only take part in
    finding the bins of the features.
    """
    held = rows.predict_others([(e, *rows.except_for(column, fold)) for e, column, fold in wanted])
    found = {r["fit"]: r["R2"] for r in regression_metrics(held, "label", "prediction", by=["fit"]).collect()}
    return [float(found[k]) for k in range(len(wanted))]


def cv_scores(models: Mapping[str, Estimator], df: DataFrame, label: str, fold_col: str,
              k: int) -> DataFrame:
    """``Model, Mean_R2, Std_R2 (population), Scores`` per model, best mean first."""
    spark = df.sparkSession
    trees = {name: est for name, est in models.items() if isinstance(est, TreeRegressor)}
    wanted = []
    if trees and SharedRows.fits(df.count(), max(len(est.features) for est in trees.values())):
        first = next(iter(trees.values()))
        shared = SharedRows(df, first.features, label, first.key, [fold_col])
        wanted = [(est.ensemble, fold_col, f) for est in trees.values() for f in range(k)]
    # The linear models' many short jobs run beside the one long job that grows all trees.
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        grown = pool.submit(ensemble_fold_scores, shared, wanted) if wanted else None
        others = {name: [pool.submit(fold_score, est, df, label, fold_col, f) for f in range(k)]
                  for name, est in models.items() if not (wanted and name in trees)}
        scores = {name: [f.result() for f in found] for name, found in others.items()}
        if grown:
            scores |= {name: grown.result()[i * k:(i + 1) * k] for i, name in enumerate(trees)}
    rows = [(name, float(np.mean(scores[name])), float(np.std(scores[name])), scores[name]) for name in models]
    out = spark.createDataFrame(rows, "Model string, Mean_R2 double, Std_R2 double, Scores array<double>")
    return out.orderBy(F.desc("Mean_R2"), "Model")


# ---------------------------------------------------------------- random search

# The forest search space: trees 300 to 1000, depth unlimited or 8 to 18,
# minimum rows per leaf, features per split, row sample (None = all rows) and
# minimum impurity decrease. Bootstrap is always on.
SEARCH_SPACE = {
    "num_trees": ("int_range", 300, 1000),
    "max_depth": (None, 8, 10, 12, 14, 16, 18),
    "min_leaf": (1, 2, 4, 8),
    "feature_subset": ("sqrt", "0.5", "0.7"),
    "row_sample": (None, 0.7, 0.85),
    "min_impurity_decrease": (0.0, 0.0001, 0.001),
}


def sample_candidates(n_iter: int = 50, seed: int = 42,
                      space: Mapping = SEARCH_SPACE) -> list[ForestSettings]:
    """``n_iter`` settings drawn independently and uniformly from ``space``."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_iter):
        drawn = {}
        for name, choices in space.items():
            if isinstance(choices, tuple) and choices and choices[0] == "int_range":
                drawn[name] = int(rng.integers(choices[1], choices[2] + 1))
            else:
                drawn[name] = choices[int(rng.integers(0, len(choices)))]
        out.append(ForestSettings(**drawn))
    return out


SCORE_SCHEMA = T.StructType([
    T.StructField("candidate", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("r2", T.DoubleType()),
])


def _finished(spark: SparkSession, folder: str) -> set[tuple[int, int]]:
    """Scores written so far; none when the folder does not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return set()
    done = spark.read.schema(SCORE_SCHEMA).parquet(folder)
    return {(r["candidate"], r["fold"]) for r in done.collect()}


def random_search(df: DataFrame, features: Sequence[str], label: str, fold_col: str, k: int,
                  score_folder: str, n_iter: int = 50, seed: int = 42,
                  space: Mapping = SEARCH_SPACE,
                  on_score: Callable[[int, int, float], None] | None = None) -> DataFrame:
    """Score every sampled forest on ``k`` folds; one row per candidate.

    Each (candidate, fold) R2 is appended to ``score_folder`` as soon as it is
    known, and pairs already there are not refitted, so a stopped search
    resumes where it left off. Returns the settings, ``mean_r2``, ``std_r2``
    (population) and ``is_best`` (the highest mean, lowest candidate on ties).
    """
    spark = df.sparkSession
    cands = sample_candidates(n_iter, seed, space)
    done = _finished(spark, score_folder)
    shared = SharedRows(df, features, label, "row_id", [fold_col]) if SharedRows.fits(df.count(), len(features)) else None
    for i, c in enumerate(cands):
        left = [f for f in range(k) if (i, f) not in done]
        for some in [left] if shared else [[f] for f in left]:
            if not some:
                continue
            if shared:
                scores = ensemble_fold_scores(shared, [(c.ensemble(len(features), seed), fold_col, f) for f in some])
            else:
                model = fit(c.regressor(features, label, seed), df.where(F.col(fold_col) != some[0]))
                scores = [float(metrics_dict(model.transform(df.where(F.col(fold_col) == some[0])), label)["R2"])]
            rows = [(i, f, r2) for f, r2 in zip(some, scores)]
            spark.createDataFrame(rows, SCORE_SCHEMA).coalesce(1).write.mode("append").parquet(score_folder)
            for row in rows if on_score else ():
                on_score(*row)
    scores = spark.read.schema(SCORE_SCHEMA).parquet(score_folder)
    per = scores.groupBy("candidate").agg(F.avg("r2").alias("mean_r2"),
                                          F.stddev_pop("r2").alias("std_r2"),
                                          F.count("*").alias("folds"))
    settings = spark.createDataFrame(
        [(i, c.num_trees, c.max_depth, c.min_leaf, c.feature_subset,
          None if c.row_sample is None else float(c.row_sample), float(c.min_impurity_decrease))
         for i, c in enumerate(cands)],
        "candidate int, num_trees int, max_depth int, min_leaf int, feature_subset string, "
        "row_sample double, min_impurity_decrease double")
    table = settings.join(per, "candidate", "left")
    best = table.orderBy(F.desc_nulls_last("mean_r2"), "candidate").select("candidate").first()[0]
    return (table.withColumn("is_best", F.col("candidate") == F.lit(best))
            .select("candidate", "num_trees", "max_depth", "min_leaf", "feature_subset",
                    "row_sample", "min_impurity_decrease", "mean_r2", "std_r2", "is_best")
            .orderBy("candidate"))


def settings_of(table: DataFrame, candidate: int) -> ForestSettings:
    r = table.where(F.col("candidate") == candidate).first()
    return ForestSettings(num_trees=r["num_trees"], max_depth=r["max_depth"], min_leaf=r["min_leaf"],
                          feature_subset=r["feature_subset"], row_sample=r["row_sample"],
                          min_impurity_decrease=r["min_impurity_decrease"])


__all__ = ["MODEL_NAMES", "ForestSettings", "candidate_models", "fit", "holdout_scores",
           "fold_scores", "cv_scores", "SEARCH_SPACE", "sample_candidates", "random_search",
           "settings_of", "regression_metrics", "UNLIMITED_DEPTH"]
