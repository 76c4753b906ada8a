"""Structured Streaming jobs that keep tables current as post loads and bars arrive.

Every stream runs its merge in `foreachBatch`. Each micro-batch writes its result
under its own batch id, and reads only what earlier batches wrote; a batch that is
retried after a failure overwrites its own output, so restarting from the stream's
checkpoint never loses or double-counts a row.
"""
