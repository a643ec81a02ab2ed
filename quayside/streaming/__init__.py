"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Rows may be duplicated or arrive weeks late, and none may be dropped, so the streams use no watermarks. The queries are
also stateless: state is persisted in stored tables, from which each micro-batch reads only the dates or IDs it
contains. Every step of a micro-batch is safe to retry.

In addition to ``source`` and ``store``, the jobs share these parameters:

``files_per_batch``
    Maximum number of source files per micro-batch. This bounds the work per batch, even when processing a backlog.
``every``
    Trigger interval, such as ``"5 minutes"``, at which the job polls for new files until stopped. If omitted, the job
    processes the available files and returns; the next run with the same store resumes from the checkpoint.
"""
