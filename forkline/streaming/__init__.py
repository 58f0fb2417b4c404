"""Structured Streaming jobs that update tables incrementally.

Each job has two entry points. One takes a streaming DataFrame and returns a writer, on which the
caller sets a trigger and a checkpoint. The other, named `stream_*`, replays a stored feed through
that writer in arrival order, restarting between batches, and returns the resulting table.
"""
