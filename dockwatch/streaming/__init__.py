"""Structured Streaming jobs over a watched folder.

Every job takes a :class:`~dockwatch.streaming.watch.Watch` and returns its running query. Late data
is never dropped, so the jobs cannot use watermarks. Instead of keeping the full history in the
state store, they merge each micro-batch into a table or rewrite only the affected date partitions.
A job's tables must stay consistent with its checkpoint: retain or reset them together.
"""
