"""Structured Streaming jobs that update tables incrementally as files arrive.

They take the same arguments as the batch jobs and return their table once they have caught up.
Late data is always accepted, and results do not depend on batch boundaries or arrival order.
"""
