"""Spark-native analytics for taxi trip records.

The package is organised by what the code works on:

* ``sources``   -- reading and writing trip tables, file listings.
* ``functions`` -- column expressions (derived trip features, rounding).
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, sampling, reports,
  routes, profiling, resubmission merges, stored-prediction evaluation.
* ``ml``        -- Spark ML feature preparation, model fitting and tuning.
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)``, read the trip
  tables from ``data_dir`` and compose operators into one result.
* ``streaming`` -- Structured Streaming versions of the cleaning, demand,
  zone-activity and resubmission jobs.
* ``cli``       -- ``python -m tripkit list`` / ``run JOB DATA_DIR`` for shells
  and ``spark-submit``.

Every operator is a plain function over DataFrames, so jobs compose with
``DataFrame.transform`` and Catalyst sees one logical plan per result.
"""

__all__ = ["cli", "functions", "ml", "operators", "plans", "sources", "streaming"]
