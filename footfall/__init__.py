"""footfall: store-visit time series on Spark.

The library classifies places by industry code, expands weekly foot-traffic
rows into daily observations and computes, per store category and day, the
exact median visits per store with a one-deviation band, counting stores that
reported nothing as zeros and laying every year over the 2020 calendar.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution choose the physical plan.  Sub-packages:

* ``functions``  Column expressions (parsing, dates, CSV text).
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      Whole reports and the views derived from them.
* ``sources``    Readers: parquet tables, CSV deliveries, zip archives, JSON catalogs.
* ``sinks``      Writers: per-category CSV folders, single CSV files, JDBC.
* ``streaming``  Restartable ingestion, incremental report and upsert tables.
"""

__version__ = "0.1.0"
