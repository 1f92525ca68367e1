"""Exact per-group operations that stay parallel under data skew.

A few high-traffic services dominate the logs, so a plain window or percentile per service would
send a large share of the table to one task. These modules are independent of the log schema.
"""
