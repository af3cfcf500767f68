"""End-to-end jobs.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``trip_records.parquet``, ``trip_resubmissions.parquet`` and
``model_scores.parquet`` (each a Parquet file or a folder of part files).
A job reads what it needs, composes operators and returns a DataFrame.
Jobs that write tables put them in a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
