"""Batch jobs that write files and update tables.

Each job takes a ``run_id``. Rerunning with the same id resumes an interrupted run and skips work
that is already complete; omitting the id starts a new run.
"""
