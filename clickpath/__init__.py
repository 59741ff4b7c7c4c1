"""clickpath: clickstream sessions, session reports and lift-car dispatch tables on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from Spark
built-ins; jobs in :mod:`clickpath.plans` read tables, run the operators and write
results.  See the README for the catalogue.
"""

__version__ = "0.1.0"
