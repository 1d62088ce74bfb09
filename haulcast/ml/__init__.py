"""Feature preparation, training, tuning, evaluation and scoring on Spark ML."""
