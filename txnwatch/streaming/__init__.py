"""Structured Streaming versions of the detectors, reports, feed ingest and alert derivation.

Sources are file streams over table folders with declared schemas. Repeated rows are
dropped with watermark-bounded state; sinks are exactly-once (the file sink, or
``foreachBatch`` writers that write each epoch to a new attempt folder, of which
readers take one complete attempt per epoch, so a replayed epoch never counts twice
and nothing is deleted). Every query also has a ``run_*`` function that drains the
available input and returns the final table as a batch DataFrame.
"""
