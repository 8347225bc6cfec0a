"""txnscope: batch and streaming transaction analytics on Spark.

The library cleans raw payment records, attaches customer attributes, totals
them by region and month, flags per-region interquartile-range outliers,
builds regional reports, checks data quality and writes the results.  Every
step is a DataFrame transformation planned by Catalyst; nothing is collected
to the driver except small, size-bounded statistics tables.
"""

__version__ = "0.1.0"
