"""eventlake: Spark-native cleaning, loading and reporting of mobile-app event deliveries.

The package turns raw vendor deliveries (event rows that may repeat, arrive late or be
corrected) into one clean version per event, loads them incrementally, checks them and
reports revenue, spend and return on ad spend. Everything is expressed with the
DataFrame API so Catalyst plans it and the work is spread over the cluster.

Layout:
    functions  column expressions (parsing, normalization, keys)
    operators  DataFrame -> DataFrame building blocks (dedup, upsert, windows, joins)
    sources    reading tables and vendor CSV lines; writing partitioned outputs
    plans      end-to-end jobs and reports, each a function of (spark, tables_dir)
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
