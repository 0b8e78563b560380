"""eventide: keyed, event-time data processing on Spark.

Composable DataFrame functions for reading logs, change streams and tables;
mapping, filtering and re-keying records; latest-value tables and as-of
enrichment; stream joins; reconciliation; and event-time aggregation with
panes, triggers and late-data rules.  Planning, shuffles and state are left
to Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
