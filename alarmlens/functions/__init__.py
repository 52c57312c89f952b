"""Column helpers.

- ``time``: zoned event-time text to instants and back, UTC dates, hours and window starts.
- ``json``: alarm messages in (parse with status) and alarm and result messages out.
"""
