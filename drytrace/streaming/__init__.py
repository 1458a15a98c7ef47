"""Structured Streaming versions of the alignment jobs, restartable from their checkpoints."""
