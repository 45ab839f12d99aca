"""Restartable Structured Streaming jobs that process the message stream.

Each job is a subclass of :class:`tapledger.streaming.job.StreamJob`. A companion function takes a Spark
session and a data directory, replays the archived messages through the job and returns its result.
"""
