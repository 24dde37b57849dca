"""Structured Streaming jobs: the same operators as the batch jobs, read with
``readStream`` and written with checkpointed, exactly-once file sinks."""
