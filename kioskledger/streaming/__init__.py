"""Streaming jobs that update results incrementally as exports arrive.

Prints can arrive weeks late and must still be paid, so these jobs do not use watermarks. State is
stored in tables partitioned by week or month. Each micro-batch reads only a few partitions and
writes only the rows that it changes.
"""
