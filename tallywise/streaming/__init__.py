"""Structured Streaming jobs that update their results incrementally as files arrive.

Each job watches an `arrivals` directory and writes its output and checkpoint to a `store`
directory. When restarted on the same store, it resumes from the checkpoint with exactly-once
semantics. There is no watermark, so late data is never dropped.
"""
