"""tarmac: airport punctuality analytics on Spark.

From a stored event log or from per-type topic streams of departure and arrival
events, tarmac computes each airport's mean delays, flight count and latest event
time over sliding windows, appends them to a stats table, and serves per-airport
histories and a map-ready view of the newest figures. It also loads, filters,
jitters and routes event logs. Every transform is a DataFrame -> DataFrame function
built from Spark's own column expressions, so the same code runs in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
