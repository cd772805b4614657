"""Batch and streaming pipelines for a speech-transcription gateway's logs, on Spark."""

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own code with any Python function Spark sends to executors
# (the pandas UDFs and stateful stream functions), so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(__import__(__name__))
