"""adlytics: Spark-native analytics for web-traffic and ad-banner logs.

Batch reports over page views and banner impressions, streaming ingestion
of banner messages into a day-partitioned store and a mergeable sketch
table, and exact or sketch-based distinct-user reach over business days.
Every operator is a DataFrame or Column transformation, so Catalyst and
Tungsten plan the work and it runs wherever the session runs.
"""

__version__ = "0.1.0"
