"""Streaming jobs.

Each job takes ``(spark, data_dir, target, pace)``. By default it processes all available data, stops, and
returns the stored results; with ``Pace(every=...)`` it runs indefinitely. When restarted with the
same ``target``, it resumes from its checkpoint. Spark may replay a micro-batch after
a failure, so every batch processing step is idempotent.
"""
