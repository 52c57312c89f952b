"""Structured Streaming jobs with checkpointed, idempotent restarts.

- ``counts``: the exact count stream (count-based watermark, late output), the native and clock-time streams.
- ``ingest``: landing messages as a typed table with a quarantine.
- ``results``: the merged results store and de-duplicated critical alerts.
- ``breach``: the hourly breach report over the message stream.
- ``delta``: the delta trigger over the message stream.
- ``batches``: sources, per-batch outputs, alternating state slots and progress.
"""
