"""Structured Streaming jobs over message streams.

Jobs that report per batch interval run stateless aggregations inside
``foreachBatch`` and write each micro-batch under its own ``batch_id``; a batch
replayed after a restart replaces its own output, so the sink holds every input
row exactly once with a replayable source. Event time (``ts``) defines the
intervals, so late rows land in their own interval as extra sink rows, which
readers add up.
"""
