"""Structured Streaming jobs.

Each job returns a configured writer. Pass it to `slotflow.streaming.batches.drain` to process all
available input, or set a trigger and start it to run continuously. Either way it resumes from its
checkpoint in the warehouse.
"""
