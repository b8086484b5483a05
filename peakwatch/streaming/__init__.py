"""Tables that are updated incrementally as readings arrive.

Readings can arrive days late and must still be counted, so no watermark could close a window and
Spark's state store would grow unbounded. State is kept in the stored tables instead, and
each batch reads and rewrites only the affected partitions.
"""
