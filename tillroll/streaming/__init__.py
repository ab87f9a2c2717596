"""Structured Streaming jobs that incrementally update tables as new files land.

Each job processes all available files and returns its table. Called again with the
same ``output_dir`` it resumes from its checkpoint; given an ``interval`` it keeps running.

Lines can be redelivered or arrive arbitrarily late and must still be counted exactly once, so no
job sets a watermark. State holds one small entry per key, never a list of a key's rows.
"""
