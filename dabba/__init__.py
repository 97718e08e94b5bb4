"""dabba: food-delivery order events on Spark.

Turns order feeds into lifecycle events, routes them to topics as keyed JSON
records, reads topics back as typed events (setting bad records aside), and
runs the operational and business reports a delivery platform needs over the
landed events. Every operator is a DataFrame-to-DataFrame function built from
Spark column expressions, so the same code serves batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
