"""Incremental jobs: keep the catalog and the signal store current as files arrive.

Both jobs use Structured Streaming with a checkpoint, so a restart resumes after the last
committed micro-batch, and write each micro-batch under its batch id. A batch that is
replayed after a failure overwrites its own output, so no file is dropped or repeated.
"""
