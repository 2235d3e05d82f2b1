"""Structured Streaming jobs that incrementally update tables as files land.

Each call processes the data that has arrived since the last call with the same ``output`` and then stops,
so it can be run from any scheduler. Without a ``landing`` folder, a job backfills from the warehouse
table. Rows can arrive months late and must not be dropped, so no job uses a watermark.
"""
