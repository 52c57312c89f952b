"""Batch jobs over the alarm tables; each has a ``(spark, data_dir)`` entry point.

- ``counts``: routed window counts, their union, wire messages, redelivery views.
- ``records``: routing keys and routes, JSON messages, parsing, quarantine, typed CSV, error injection.
- ``producer``: the CSV replay as routed messages and the CSV equipment-failure count.
- ``replay``: the stored stream replayed with per-route watermarks, statuses, late output and firings.
- ``results``: reports over stored window emissions.
- ``reports``: failure frequency, daily repeats, breach timing, correlation, traffic shares, alerts, bursts.
"""
