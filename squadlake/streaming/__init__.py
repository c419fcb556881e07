"""Structured Streaming jobs over folders of arriving files.

Every job keeps its progress in a checkpoint folder, so it can be stopped and started again: a
restart resumes after the last committed micro-batch. Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writes that overwrite one folder per batch id, so a replayed batch replaces its own
output instead of adding to it. ``availableNow`` runs drain what has arrived and stop.
"""
