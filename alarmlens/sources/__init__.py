"""Sources and sinks: alarm tables, CSV files and JSON message streams.

- ``tables``: the stored alarm tables (one Parquet dataset each) and input spreading.
- ``csv``: CSV cells bound by header name, typed with defaults, and the bad-cell log.
- ``messages``: raw JSON messages as a table or a stream, parsed with a status, and the quarantine.
"""
