"""hirescope: a Spark-native warehouse for job-market and market-quote data.

Daily snapshots of fetched pages and API responses are turned into records on
the executors, cleaned into base tables, kept as type-2 slowly changing
histories, loaded into a star schema and checked for quality.  Everything runs
through the DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
