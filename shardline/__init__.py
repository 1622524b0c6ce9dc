"""shardline: Spark jobs that turn loan-application data into training data,
predictions and metrics for a next-merchant recommender.

Every operator is a plain function from DataFrames to a DataFrame. Column
roles, item counts, seeds, sizes and paths are arguments; the defaults are the
settings of the recommender's data preparation and training.
"""

__all__ = ["schema", "session"]
