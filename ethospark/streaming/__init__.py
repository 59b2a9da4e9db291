"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a file stream, keeps its progress and
state in a checkpoint folder, and writes results so that a stopped run
resumes without losing or repeating rows.  Readers turn what was written
into the same tables the batch jobs return.
"""
