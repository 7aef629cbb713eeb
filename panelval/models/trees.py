"""Tree ensembles on MLlib, with scikit-learn and XGBoost style settings translated.

* Forest: bagged trees on bootstrap samples. "Unlimited" depth becomes MLlib's
  limit of 30 and "all features per split" is ``featureSubsetStrategy="all"``
  (MLlib's ``"auto"`` would use a third of them for regression).
* Boosting: MLlib fits each new tree to the negative gradient of squared
  error, which is twice the residual, so a learning rate ``r`` on residual
  trees is ``stepSize = r / 2``. Row sampling is ``subsamplingRate``; feature
  sampling is per split in MLlib rather than per tree.
* Single tree: a squared-error regression tree of a given depth.

Trees split on binned feature values (``maxBins``), train level by level over
the whole distributed table, and are seeded. Seeded results depend on how
rows are partitioned, so ``stable_input`` fixes the layout before a fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNLIMITED_DEPTH = 30


def assembled(features: Sequence[str], estimator, vector_col: str = "features") -> Pipeline:
    """Pipeline of a vector assembler over named columns and an MLlib estimator."""
    va = VectorAssembler(inputCols=list(features), outputCol=vector_col, handleInvalid="error")
    return Pipeline(stages=[va, estimator])


def random_forest(label: str = "label", trees: int = 300, max_depth: int | None = None,
                  seed: int = 42, feature_subset: str = "all", min_leaf: int = 1,
                  row_sample: float | None = None, min_info_gain: float = 0.0,
                  max_bins: int = 32, bootstrap: bool = True) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=label, featuresCol="features", numTrees=int(trees),
        maxDepth=UNLIMITED_DEPTH if max_depth is None else int(max_depth),
        featureSubsetStrategy=str(feature_subset), minInstancesPerNode=int(min_leaf),
        subsamplingRate=1.0 if row_sample is None else float(row_sample),
        minInfoGain=float(min_info_gain), bootstrap=bootstrap, seed=int(seed),
        maxBins=max_bins, maxMemoryInMB=512, cacheNodeIds=True)


def boosted_trees(label: str = "label", rounds: int = 300, rate: float = 0.1, max_depth: int = 6,
                  subsample: float = 0.8, colsample: float = 0.8, seed: int = 42,
                  max_bins: int = 32) -> GBTRegressor:
    return GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=int(rounds), stepSize=rate / 2.0,
        maxDepth=int(max_depth), subsamplingRate=float(subsample),
        featureSubsetStrategy=str(colsample), lossType="squared", seed=int(seed),
        maxBins=max_bins, maxMemoryInMB=512, cacheNodeIds=True, checkpointInterval=10)


def decision_tree(label: str = "label", max_depth: int = 8, seed: int = 42,
                  max_bins: int = 32) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(labelCol=label, featuresCol="features", maxDepth=int(max_depth),
                                 seed=int(seed), maxBins=max_bins, maxMemoryInMB=512)


def stable_input(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition on a unique key and sort within partitions, so seeded fits repeat."""
    return df.repartition(partitions, F.col(key)).sortWithinPartitions(key)
