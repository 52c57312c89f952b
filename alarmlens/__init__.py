"""Alarm analytics on PySpark.

Base-station sensor alarms are routed by sensor and alarm type, counted in
event-time windows with corrections for late records, and summarised in batch
reports. Every job is a DataFrame transformation, so the same code runs on a
laptop session and on a large cluster.

Subpackages:

- ``sources``: readers and writers for alarm tables, CSV files, JSON message
  streams and stored window results.
- ``functions``: column helpers for event-time text and JSON wire formats.
- ``operators``: routing, windowed aggregation, count-based watermarks,
  lateness, the delta trigger and latest-emission selection.
- ``plans``: complete batch jobs over the alarm tables.
- ``streaming``: Structured Streaming jobs with checkpointed restarts.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value when Spark ships them.

    The grouped pandas functions run in Python workers on the executors.
    Pickling them by value means the workers need pyspark, pandas and numpy,
    but not this package installed or on their path.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
