"""pitwall: motor-racing analytics on Spark.

Batch ingestion of raw racing files into a processed Parquet zone, presentation reports
(race results, standings, re-scored rankings), catalog registration, and a library of
analytic, data-quality, graph, streaming and approximate jobs over the same tables.
"""

__version__ = "0.1.0"
