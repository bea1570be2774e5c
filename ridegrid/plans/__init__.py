"""Named jobs over a data folder of ``<table>.parquet`` tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Where the
result can be stated in SQL, a DuckDB statement over the same tables sits next
to the job as a ``*_SQL`` constant; the tests compare the two.
"""
