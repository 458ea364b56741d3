"""Runnable jobs over a folder of tables (`<folder>/<name>.parquet`).

Each job takes `(spark, folder)` and returns a DataFrame; jobs that load or
stage data write their tables under a fresh run folder inside the shared
folder named by `spark.checkpoint.dir`.
"""
