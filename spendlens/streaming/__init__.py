"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes the available input and returns its table. When rerun with the same ``output_dir``,
it resumes from its checkpoint, so a restart neither loses nor duplicates rows.
"""
