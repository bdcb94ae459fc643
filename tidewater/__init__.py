"""Clean, load and monitor large Parquet landing data of geolocated occurrence records.

The package is a set of Spark DataFrame programs: cleaning and profiling
operators (``tidewater.operators``), column expressions
(``tidewater.functions``), sources and sinks, batch load plans
(``tidewater.plans``), incremental loads with Structured Streaming
(``tidewater.streaming``) and analyses of the per-batch metrics log.
``tidewater.jobs`` exposes each job as a function of a session and a folder of
tables.
"""

__version__ = "0.1.0"
