"""tocoflow: cleaning, profiling and multiclass modelling of cardiotocography exams on Spark.

The package turns raw exam segments into clean training tables, profiles them,
splits and rebalances them reproducibly, fits leakage-free preprocessing, trains
and ranks classifiers, explains them and scores new segments, in batch or as a
stream. Everything is expressed with Spark DataFrames and Spark ML.
"""

__all__ = ["presets"]
