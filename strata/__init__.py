"""strata: binary classification on wide tables of repeated measurements, on Spark.

The library profiles recordings, averages them per subject, prunes correlated
features, selects the best by chi-squared score, splits and rebalances
reproducibly, trains MLlib models, evaluates them with exact metrics, explains
them with importances and Shapley values, and validates and scores requests in
batch or as a stream.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``strata.plans`` compose them.
"""

__version__ = "0.1.0"
