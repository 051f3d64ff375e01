"""pagemetrics: ticket web pages to time-series price metrics, on Spark.

Jobs read tables of requests, recorded fetches and store write logs, extract
price records from the stored pages, format them as line-protocol points, write
them to a time-series store in batches, and read the store back by
measurement, time range, shard or query.
"""

__version__ = "0.1.0"
