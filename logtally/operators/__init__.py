"""Log analyses implemented as DataFrame transformations.

Unless documented otherwise, rows are not deduplicated, service names are matched exactly, and rows
with a null service name form one group. Ranking, rolling-window and exact-percentile operators
profile their input eagerly, so their results reflect the data at call time.
"""
