"""End-to-end jobs over stored tables.

Each job takes a SparkSession and the folder holding the project's tables
(``<dir>/<table>.parquet``), runs operators from ``quotelake.operators``, writes
where the job lands or publishes data, and returns its result as a DataFrame.
Written output goes to a fresh folder under ``spark.checkpoint.dir`` unless a
location is given.
"""
