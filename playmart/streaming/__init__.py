"""Structured Streaming versions of the log loads.

Every job reads arriving files with an explicit schema, keeps its progress
and state under a checkpoint folder, and writes idempotently, so stopping
and restarting at any point gives the same final table.
"""
