"""Structured Streaming jobs that keep stored tables up to date.

These jobs must not drop late data, so they use no watermark and their state never expires. State is
therefore kept in stored tables rather than the executors' state store. This also lets each micro-batch be
pre-aggregated before the shuffle and joined with adaptive query execution, which stateful operators lack.
"""
