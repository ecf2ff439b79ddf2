"""meterwise: trip-earnings analytics for metered ride data, on Spark.

Monthly trip files land as they are exported. The library loads them into a
bronze table that is safe to reload, cleans them into a typed silver table,
enriches trips with zones, rates and tip measures, checks data quality, and
builds the summary tables ("marts") and reports that show where, when and on
which kinds of trip a driver earns the most per working hour.

Layout:

* ``meterwise.functions`` - column expressions (rounding, durations, rates).
* ``meterwise.sources``   - reading landed files, bronze, silver and zone tables.
* ``meterwise.operators`` - DataFrame -> DataFrame transformations.
* ``meterwise.plans``     - multi-step loads, refreshes and month runs, and one
  job per question that reads a folder of landed tables.
* ``meterwise.streaming`` - the same loads as Structured Streaming queries.
"""

__version__ = "0.1.0"
