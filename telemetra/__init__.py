"""telemetra: room-sensor telemetry analytics on Apache Spark.

Raw broker records become validated readings; readings become sliding-window
statistics, occupancy flags, rolling light means, actuator commands, history
tables and feed-quality reports.  Every operator is a ``DataFrame -> DataFrame``
function that works the same on batch tables and, where it makes sense, on
Structured Streaming DataFrames.
"""

__version__ = "0.1.0"
