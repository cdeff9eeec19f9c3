"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

Messages can arrive months late and must still be processed, so no watermark can safely expire
state. The jobs therefore keep their state in Parquet tables instead of Spark's state store. Each
micro-batch reads only the date partitions or customer buckets that it affects.
"""
