"""Structured Streaming versions of the loads, built from the same transformations as the batch jobs.

Each function turns a streaming DataFrame into a writer. Run it continuously with ``running.start``,
or process the available input and stop with ``running.run_available_now``. No job sets a watermark,
because rows can arrive months late and must still be included.
"""
