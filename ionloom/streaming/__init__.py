"""Structured Streaming jobs that update results incrementally as data arrives.

Each job processes all files available in an inbox folder and returns its persisted result, or
keeps polling if its `Intake` sets a poll interval. When restarted with the same `output_dir`,
it resumes from its checkpoint.
"""
