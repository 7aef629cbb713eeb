"""Models against closed forms and brute force on small tables built here (numbers made up)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelval.models.selection import random_search, sample_candidates


def _data(spark, n=120, p=4, seed=0, collinear=True):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    if collinear:
        X[:, -1] = 2 * X[:, 0] - X[:, 1]
    y = X @ rng.normal(size=p) + 0.3 * rng.normal(size=n) + 1.0
    names = [f"x{i}" for i in range(p)]
    rows = [(int(i), *map(float, X[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["row_id"] + names + ["y"])
    return X, y, names, df


def _pred(model, df):
    return np.array([r["prediction"] for r in model.transform(df).orderBy("row_id").collect()])


def test_random_search_resumes_without_refitting(spark):
    _, _, names, df = _data(spark, n=60, collinear=False)
    df = df.withColumn("fold", (F.col("row_id") % 3).cast("int"))
    space = {"num_trees": (2, 3), "max_depth": (2, 3), "min_leaf": (1,), "feature_subset": ("all",),
             "row_sample": (None,), "min_impurity_decrease": (0.0,)}
    folder = spark.conf.get("spark.checkpoint.dir") + "/search_test"
    fits = []
    first = random_search(df, names, "y", "fold", 3, folder, n_iter=2, space=space,
                          on_score=lambda c, f, r: fits.append((c, f)))
    assert len(fits) == 6 and first.where("is_best").count() == 1
    again = random_search(df, names, "y", "fold", 3, folder, n_iter=2, space=space,
                          on_score=lambda c, f, r: fits.append((c, f)))
    assert len(fits) == 6
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in again.collect())
    assert len(sample_candidates(50)) == 50
