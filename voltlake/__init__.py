"""voltlake: Spark-native analytics for electric-vehicle charging networks.

The package turns raw station, weather and grid feeds plus operational tables
(sessions, telemetry, queues, failures, tickets, notes) into a star schema,
daily marts, data-quality results, model features and models, station
recommendations and a searchable maintenance-text index. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions so that
Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
