"""Structured Streaming jobs for the payment message feed.

Each job stores its checkpoint and tables under one folder, and can be stopped and restarted at any point without
losing or duplicating rows.
"""
