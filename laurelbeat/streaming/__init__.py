"""Structured Streaming jobs that incrementally update tables from incoming files and feeds.

Each job checkpoints next to its table, so restarting it on the same directory resumes where it stopped. The final
tables don't depend on arrival order or micro-batch boundaries. Duplicates can arrive arbitrarily late, so no job uses
a watermark; state is stored in RocksDB, off the executor heap.
"""
