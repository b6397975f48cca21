"""casewise: customer-support log and ticket analytics on Spark.

The package cleans raw multi-line application logs and help-desk ticket
extracts, lands them in a lake of Parquet files and catalog tables, and
computes the ticket and log reports (volumes, resolution times, agent
performance, error counts, latency) with DataFrames, Spark SQL and
Structured Streaming.

Layout:

* ``functions``  column expressions (parsing, time arithmetic, key decoding)
* ``operators``  DataFrame -> DataFrame steps, aggregates and reports
* ``sources``    scans and sinks: raw files, CSV, JDBC, Parquet, catalog tables
* ``plans``      end-to-end batch jobs and table-folder query runners
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
