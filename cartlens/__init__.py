"""cartlens: abandoned-cart detection, scoring and reporting on Spark.

The library reads shop events from an event log or a Kafka-shaped topic,
finds carts abandoned within 5-minute event-time windows, scores them with
configurable propensity rules, and builds the dashboard's tables from the
scorer's CSV exports. The same DataFrame transforms run in batch and under
Structured Streaming, using built-in Spark functions only.
"""

__version__ = "0.1.0"
