"""Structured Streaming versions of the count, mean, sampling and ranking jobs.

Every function takes a streaming DataFrame and an output directory, and returns the started query.
The checkpoint is stored in ``<output>/_checkpoint``, so restarting with the same directory resumes
the stream with exactly-once semantics. With ``until_caught_up`` the query stops after processing
all available input. No stream has a watermark, so late rows are never dropped.

Read the results with :func:`batchlens.sources.keyed_table.read_current_snapshot`.
"""
