"""End-to-end batch jobs that read an input path and write to an output directory.

Each job overwrites only its own fixed paths in the output directory; other files are untouched.
"""
