"""Structured Streaming jobs over landed invoice lines and dashboard selections.

Landed lines arrive as Parquet files in a landing folder; each job reads them
with ``readStream``, applies the same transforms as the batch queries, and
keeps its progress in a checkpoint folder so a stopped job resumes where it
stopped without losing or double-counting lines.
"""
