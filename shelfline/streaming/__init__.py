"""Streaming jobs that incrementally update tables as files and change events arrive.

A change can arrive arbitrarily late and must still be processed, so no watermark can be used to evict
state. Instead, the jobs store their state in Parquet tables alongside their results, and commit both
atomically with the micro-batch ID.
"""
