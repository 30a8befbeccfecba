"""Structured Streaming jobs that incrementally update word counts, baskets, rules, predictions and clusters.

Each job builder takes a streaming DataFrame and a directory on shared storage for its checkpoint and output
tables, and returns a ``StreamJob``. A job restarted on the same directory resumes from its checkpoint.
"""
