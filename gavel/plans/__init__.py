"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

The modules group the jobs by what they read: the event topic, its raw
messages, the keyed result table with its write log, and the scraped metrics.
Where a job's result can be stated in SQL, the module also holds that SQL as a
constant, written for DuckDB over the same tables, as an independent check.
"""
