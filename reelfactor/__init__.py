"""A movie recommender on PySpark: rating ingestion, factorization machines, ranking and serving."""

__version__ = "0.2.0"
