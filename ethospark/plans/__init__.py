"""End-to-end jobs: each reads the tables of a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that persist results also take
an optional output folder.
"""
