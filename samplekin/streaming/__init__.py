"""Structured Streaming jobs over a ``Workspace``.

Each job returns its running query. Without an ``interval``, it processes the available data and
stops; with one, such as ``"1 minute"``, it keeps running. In both modes, a restart resumes from
the job's checkpoint without data loss or duplicates.
"""
