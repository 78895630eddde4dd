"""Structured Streaming jobs for data cleaning and quality monitoring.

Each job takes a streaming DataFrame and a folder for its checkpoint and output tables. It processes all
available data and returns the stored result. Rerunning with the same folder, even after a crash, resumes from
the checkpoint with exactly-once semantics. No job uses a watermark, so late data is never dropped.
"""
