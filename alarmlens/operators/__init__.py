"""DataFrame operators the jobs are built from.

- ``routing``: routing keys and routes, by a fixed map or a bindings table.
- ``windows``, ``ranges``, ``sessions``: tumbling and sliding windows, trailing-range counts, gap-based bursts.
- ``prefix_scan``, ``watermarks``: arrival-order watermarks per route without gathering a route.
- ``lateness``: statuses, late output, window firings, filling missing event times.
- ``triggers``: the delta trigger.
- ``latest``: latest and first emission per key and window.
- ``joins``, ``errors``: size-checked lookups and error injection.
"""
