"""Named jobs over a folder of retail tables: reports, checks, exports and feed loads.

Each job takes a Spark session and the folder holding the tables as Parquet
(``products``, ``stores``, ``transactions``, ``transaction_feed``) and returns
a DataFrame. Jobs that write place their output under the session's
checkpoint directory (``spark.checkpoint.dir``), in a fresh folder per run.
"""
