"""Structured Streaming jobs.

Sources are folders of Parquet files that arrive over time, read with a
declared schema. Every job writes its progress to a checkpoint folder and
can be stopped and restarted from it without losing or repeating output.
"""
