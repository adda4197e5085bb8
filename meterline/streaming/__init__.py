"""Structured Streaming intake and live usage.

Micro-batches run through ``foreachBatch``. Every batch appends its output into a
partition named by its batch id, and a batch whose partition is already stored (a
replay after a restart) writes nothing: with the checkpointed source offsets this
gives exactly-once output without ever deleting stored files. Deduplication against earlier
batches reads the stored output of batches with a lower id, so an event id is
never stored twice and the streaming state stays bounded.
"""
