"""Jobs that prepare text for training language models: filtering, deduplication, mixing and packing.

Nothing outside this package imports it, and each module works on any table with a text column.
"""
