"""Incremental and streaming processing of the recorded payment feed."""
