"""Incrementally maintained tables.

Structured Streaming jobs read the raw tables as streams of appended files;
batch-merge jobs apply caller-supplied batches. Both keep their result as a
table in buckets of customers or couriers: a batch rewrites only the buckets
it touches and then appends itself to a commit log. A batch that fails halfway
is done again, and one that is in the log is never applied twice.
"""
