"""Structured Streaming jobs over the gateway logs.

Every job reads a folder of files as a stream with a fixed schema, keeps its
progress in a checkpoint folder, and writes sinks that are safe to replay: a
micro-batch that is run again after a failure overwrites exactly its own
output (folders keyed by batch id) instead of appending twice.
"""
