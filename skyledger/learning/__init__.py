"""Models that are trained on Spark, persisted to a directory and loaded for scoring."""
