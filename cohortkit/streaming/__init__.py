"""Streaming jobs over the student tables.

Each job processes all available files and returns its current result. Rerunning with the same
``out_dir`` resumes from the last checkpoint.
"""
