"""End-to-end jobs.

Each module holds the DataFrame transforms of one family of jobs and, for
each job, an entry point ``name(spark, root)`` that reads the tables it needs
from ``root`` and returns the result DataFrame.  Where a job's result can be
stated in SQL, the module also holds that statement (DuckDB dialect, over the
tables as views under their names) as an independent check of the Spark plan.
"""
