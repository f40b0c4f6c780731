"""Structured Streaming jobs. Like batch jobs, they take ``(spark, inputs)`` and return their result.

By default, a job processes all available files and returns. When rerun with the same ``output_dir``,
it resumes from its checkpoint with exactly-once semantics. Given a trigger ``interval`` such as
``"30 seconds"``, it runs until stopped and requires an ``output_dir``.

Late data is never dropped, so there are no watermarks. To avoid unbounded Spark state, daily counts
are persisted in tables and late rows are merged into them.
"""
