"""Structured Streaming jobs.

Each job takes a :class:`~reelfactor.sources.store.Store` and a streaming DataFrame from any source.
A call processes all data that has arrived since the previous call as the next numbered batch and
returns the cumulative results. Run a job from a scheduler, or in a loop for continuous operation.
"""
