"""pdforge: credit-risk scorecard analytics on Spark.

It labels loan-months with their later outcome, builds and screens predictors,
fits scoring models and checks their predictions.  Every job takes Spark DataFrames (or a
folder of parquet tables) and returns DataFrames; the heavy work runs on the
executors as joins, aggregations, windows and shuffles.

Sub-packages:

* ``sources``   - readers, cleaning of the raw feed, servicer tape parsing,
                  table writers and the panel upsert.
* ``functions`` - column expressions (missing values, IEEE division, classes,
                  bin lookups, normal tail probabilities).
* ``operators`` - reusable Spark operators: labels, profiles, order statistics,
                  discrimination and stability metrics, WOE binning,
                  collinearity, segmentation, logistic models and selection.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - jobs that keep the panel, labels, scores and stability current
                  as files arrive.
"""

__version__ = "0.1.0"
