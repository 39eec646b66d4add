"""layerloom: a PySpark library that turns raw trip and zone files into
analytics-ready layer tables (bronze -> silver -> gold) and reports over them.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst can prune, push down and plan the whole chain.
"""

__version__ = "0.1.0"
