"""Spark-native analytics for public transit timetables.

The package loads many GTFS feeds at once, counts the vehicles serving every
stop and line in time windows, splits each trip's running time across tariff
zones and turns those hours into daily and yearly operating costs.  Every
operator is a DataFrame transformation, so the work is planned by Catalyst and
runs wherever the session runs.

Layout:

* ``functions``  column expressions (clock parsing, stop numbers, cost rules)
* ``sources``    readers for parquet tables, CSV, zipped feeds and workbooks,
                 and CSV report writers
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
