"""`pyspark.ml` estimators for the models, with support for `Pipeline`, param maps and Spark ML persistence."""

__all__ = []
