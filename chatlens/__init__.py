"""Live-chat analytics on Spark.

Decodes chat topic records, cleans messages and computes each channel's word
rate, most frequent words and most active users.  Every metric is a
``DataFrame -> DataFrame`` function that works on batch tables and on
Structured Streaming input alike; sinks keep serving tables and a columnar
archive, and batch jobs rank the archive.
"""

__version__ = "0.1.0"
