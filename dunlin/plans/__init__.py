"""Whole jobs with the signature ``(spark, data_dir)``."""
