"""Structured Streaming jobs that incrementally update tables as responses and fetches arrive.

Fetches can arrive months late and must still be processed, so a watermark could never evict state.
The jobs therefore keep state in Parquet tables rather than on the executors: each micro-batch is
aggregated, looks up only the affected keys, and commits its changes atomically.
"""
