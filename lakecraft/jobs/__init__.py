"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler or a notebook calls.  Each builds the
lazy silver and gold layers it needs from the raw tables in ``folder`` and
returns the job's result as a DataFrame; jobs that store tables write them
under the session's shared folder (``spark.checkpoint.dir``).
"""
