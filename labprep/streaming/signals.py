"""Streaming signal store: diffraction files as they arrive -> processed signals by path.

Every micro-batch hashes its files, reuses the stored signal of any content already
processed (same first 16 hex digits of SHA-256), processes only new contents once per hash and
reader, and appends ``path, hash16, intensity`` under its batch id. Rejected scans are written once,
in the batch where their file arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.operators.dedup import first_by_key
from labprep.operators.joins import maybe_broadcast
from labprep.plans import signals as sig
from labprep.sources.scans import reader
from labprep.streaming.store import read_batches, read_merged, write_batch

SIGNAL_SCHEMA = "path string, hash16 string, intensity array<float>"
KEY = ["hash16", "reader"]  # files with equal keys have equal results


def process_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Process one batch of files into ``root/signals`` and ``root/rejects``."""
    hashed = batch.select("path", "length", "modificationTime", "content",
                          F.substring(F.sha2(F.col("content"), 256), 1, 16).alias("hash16"),
                          reader("path").alias("reader")).persist()
    try:
        keys = maybe_broadcast(hashed.select("hash16").distinct())
        stored = read_batches(spark, f"{root}/signals", SIGNAL_SCHEMA)
        if stored is not None:
            # only stored signals of this batch's contents are read and reduced
            earlier = stored.where(F.col("batch_id") < batch_id).join(keys, "hash16", "left_semi")
            earlier = earlier.select("hash16", reader("path").alias("reader"), "intensity", "path")
            reused = first_by_key(earlier, KEY, "path").select(*KEY, "intensity")
        else:
            reused = spark.createDataFrame([], "hash16 string, reader string, intensity array<float>")
        fresh = hashed.join(reused.select(*KEY), KEY, "left_anti")
        # one representative file per new content and reader
        reps = first_by_key(fresh.select(*KEY, "path"), KEY, "path")
        rep_files = fresh.join(reps.select("path"), "path", "left_semi")
        result = sig.preprocess_signals(rep_files.drop(*KEY))
        done = result.signals.join(fresh.select("path", *KEY), "path").select(*KEY, "intensity")
        by_hash = done.unionByName(reused)
        rows = hashed.select("path", *KEY).join(by_hash, KEY).select("path", "hash16", "intensity")
        write_batch(rows, f"{root}/signals", batch_id)
        rejects = result.rejects.join(fresh.select("path", *KEY), "path").select(*KEY, "reason")
        all_rejects = hashed.select("path", *KEY).join(rejects, KEY).select("path", "reason")
        write_batch(all_rejects, f"{root}/rejects", batch_id)
    finally:
        hashed.unpersist()


def start_signal_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True):
    """Start the signal query over a stream of diffraction listing rows."""
    writer = (stream.writeStream.foreachBatch(lambda b, i: process_batch(spark, b, root, i))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_signals(spark: SparkSession, root: str) -> DataFrame | None:
    """Processed signals by path as of the last committed batch."""
    return read_merged(spark, f"{root}/signals", "path", "hash16", SIGNAL_SCHEMA)
