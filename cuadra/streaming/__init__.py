"""Structured Streaming jobs over the voucher, payment and card transaction feeds.

Each job reads its feed (a folder of Parquet files, or one table file) with the declared
schema, keeps progress and operator state in a checkpoint folder, and writes to a stored
table. ``run_*`` helpers run a job until the files present at start are processed
(``availableNow``), which is how a scheduled job drains its feed; restarting with the
same checkpoint resumes where the last run stopped.
"""
