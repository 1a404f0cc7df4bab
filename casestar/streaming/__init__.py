"""Structured Streaming jobs over arriving reports, corrections and deliveries.

Sinks are exactly-once on plain Parquet: each micro-batch writes into its own
``batch_id=<n>`` partition with overwrite, so a batch replayed after a restart
(same id, same input from the checkpointed offsets) replaces its own output
instead of adding to it.  Readers combine batch outputs with an aggregate that
is insensitive to batch boundaries (sum, max, or latest-per-key).
"""
