"""Streaming jobs that incrementally update a stored table as new files arrive.

Each call processes all available input and returns the table. Calling a job again with the same ``output``
resumes from its checkpoint, so it can be scheduled at any interval and retried after any failure.
"""
