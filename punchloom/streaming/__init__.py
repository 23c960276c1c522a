"""Tables updated incrementally by Structured Streaming as punches and roster changes arrive.

Payroll depends on every punch, and some arrive weeks late, so these jobs do not use watermarks. To
avoid an unbounded state store, each job keeps its state in stored tables and rewrites only the
partitions affected by a micro-batch.
"""
