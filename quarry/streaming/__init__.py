"""Structured Streaming jobs over message streams.

Every job takes a streaming DataFrame of messages (see
``quarry.sources.messages``), output paths, a checkpoint folder and a
trigger, and returns the started ``StreamingQuery``. Restarting with the same
checkpoint resumes where the last committed micro-batch ended. Jobs that
write per batch overwrite only that batch's own output, so a batch replayed
after a failure replaces its earlier partial output instead of adding to it.
"""

AVAILABLE_NOW = {"availableNow": True}
