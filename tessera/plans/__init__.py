"""Runnable jobs. Each ``run_*`` function takes ``(spark, source_dir)``, where
``source_dir`` holds one ``<table>.parquet`` per input table, and returns the
job's result as a DataFrame. Jobs that write tables do so before returning and
report what they wrote.
"""
