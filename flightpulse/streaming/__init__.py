"""Incremental jobs over arriving files, with checkpointed, restartable state."""
