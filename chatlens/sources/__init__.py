"""Sources and sinks: recorded tables, the chat topic, serving tables and the archive."""
