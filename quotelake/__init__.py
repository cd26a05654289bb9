"""quotelake: a Spark-native pipeline for daily market quotes.

Raw vendor extracts are reshaped and deduplicated into a date-partitioned Parquet
raw layer; refinement adds previous close, daily return, a seven-bar moving
average and a daily aggregate per symbol; serving queries read the published
catalog table.  Every operator is a DataFrame -> DataFrame function; reading and
writing happen only in ``quotelake.sources`` and the jobs in ``quotelake.plans``.
"""
