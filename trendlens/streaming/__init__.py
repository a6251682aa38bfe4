"""Structured Streaming jobs over landed files.

Every job reads a folder where files land (one file per micro-batch), keeps its progress
in a checkpoint folder, writes each micro-batch's results idempotently (a replayed batch
overwrites its own output) and, when asked, flushes the windows still open at the end of
the stream by reading them from the checkpoint's state store.
"""
