"""Clinical cohort analytics on Spark.

DataFrame operators and jobs for intensive-care cohort scoring (worst
measurements in a time window around an anchor event, banded into an
organ-failure score), tabular ETL and profiling of survey extracts,
classification metrics and MLlib models, image-folder scans as array
columns, and JSON report parsing. Every job is a Spark plan built from
built-in functions; Catalyst and AQE choose the physical strategy.
"""

__all__ = ["session", "rules"]
