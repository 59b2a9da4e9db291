"""ethospark: behaviour analytics for multi-animal pose tracking on Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``),
column-expression helpers (``functions``), table readers and writers
(``sources``), end-to-end jobs (``plans``) and incremental jobs
(``streaming``).  Every job takes the folder of its input tables as an
argument and returns a lazy DataFrame; nothing collects fact tables to the
Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
