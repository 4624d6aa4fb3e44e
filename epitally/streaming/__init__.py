"""Structured Streaming jobs that update stored tables as files arrive.

Each job takes a stream and an output folder, starts a query and returns a
:class:`~epitally.streaming.runtime.RunningJob`. Restarting with the same folder resumes without data
loss or duplicates. No job uses a watermark, because reports arriving weeks late must still be counted.
"""
