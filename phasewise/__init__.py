"""Phase-trace analytics on Spark.

A phase is a time interval of a cluster trace with a duration, the list of
usage patterns recognised in it and the list of jobs running in it. This
package loads raw semicolon-delimited trace lines into typed DataFrames and
computes distributions, exact quantiles, histograms, totals, shares, rankings,
interval checks and pattern searches over them, in batch and over a live feed.

Every operator is a lazy ``DataFrame -> DataFrame`` function composed of
built-in Spark expressions, so Catalyst plans it and the work stays
distributed.
"""

__version__ = "0.1.0"
