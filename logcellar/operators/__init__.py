"""Batch DataFrame transformations for logs and archives.

To avoid skew, no operator sorts, groups or joins payload rows by partition alone, since one
partition may hold a large share of all rows.
"""
