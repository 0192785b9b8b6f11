"""Structured Streaming jobs: the change feed and landing export files.

Every job writes through ``foreachBatch`` into published tables with keyed, order-insensitive merges,
and keeps its progress in a checkpoint folder under the shared root.  A micro-batch replayed after a
failure therefore changes nothing, and a restart resumes from the last committed batch.
"""
