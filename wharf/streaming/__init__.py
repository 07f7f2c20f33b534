"""Structured Streaming forms of the incremental jobs.

Each job reads landed files as a stream, processes every micro-batch with
``foreachBatch`` and records progress in a checkpoint beside its tables. A micro-batch
replayed after a failure, or after its checkpoint was lost, is recognised by the keys
already stored, so outputs are written exactly once across restarts.
"""
