"""panelval: panel-data feature engineering and regression valuation on Spark.

The library turns per-season performance records and signed contracts into a
model-ready feature table, compares and tunes regression models on it, and
values new records with a saved pipeline. Every operator is a plain
``DataFrame -> DataFrame`` function that takes column names as arguments;
anything learned from data and needed again at scoring time is saved with the
model.

Subpackages:

* ``sources``   -- readers with explicit schemas, sparse-record expansion
* ``functions`` -- column expressions (amount parsing, season years, safe division)
* ``operators`` -- cleaning, reshaping, joins, features, profiling, ordering, splits
* ``models``    -- baselines, Gram-matrix linear models, MLlib trees, metrics, selection
* ``plans``     -- the valuation preset and the runnable jobs built from it
* ``streaming`` -- Structured Streaming versions of the validation and scoring jobs
"""

__version__ = "0.1.0"
