"""Structured Streaming jobs over the landing zone.

Landed files are picked up by Spark's file stream source, which records the
files each micro-batch read in its checkpoint, so a restarted query resumes
without reading a file twice or skipping one.  Each landed file is read
whole within one micro-batch.
"""
