"""Structured Streaming counterparts of the batch jobs.

Late-arriving rows must always be processed, so no job sets a watermark.
"""
