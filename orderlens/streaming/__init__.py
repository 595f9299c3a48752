"""Incremental jobs on Structured Streaming.

Each stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into folders scoped by batch (or run), overwriting only
that scope.  A batch replayed after a failure therefore rewrites exactly
its own output, which makes every sink effectively exactly-once.
"""
