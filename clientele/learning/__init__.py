"""Feature preparation, classifiers, evaluation and tuning, built on ``pyspark.ml``."""
