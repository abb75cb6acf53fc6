"""Structured Streaming jobs that incrementally update tables as report files arrive.

Each ``follow_*`` function takes a stream and a target table, and returns a writer to start with
``runner.start``. Reports can arrive weeks late and must still be counted, so no watermarks are set.
Spark retries a micro-batch after a failure, so every table update is idempotent.
"""
