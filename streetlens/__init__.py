"""streetlens: street-level traffic and weather analytics on Apache Spark.

Camera detections and weather polls arrive as JSON messages on two topics.
The library decodes them into typed observations, enriches them with traffic
density, comfort indices, wind direction and calendar features, keeps keyed
live tables current with Structured Streaming, archives and rolls up each day
by street and part of day, and answers the monitoring queries a dashboard
needs.  Every operator is a plain ``Column -> Column`` or
``DataFrame -> DataFrame`` function, so the same code serves batch and stream.
"""

__version__ = "0.1.0"
