"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and an output folder, stores its checkpoint in that folder,
and resumes from it on restart without data loss or duplicates. No job uses a watermark, so late
data is never dropped, and results are independent of arrival order and micro-batch boundaries.
"""
