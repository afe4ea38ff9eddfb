"""DataFrame-to-DataFrame operators.  Each works on batch tables and on
Structured Streaming input alike, and uses built-in expressions only."""
