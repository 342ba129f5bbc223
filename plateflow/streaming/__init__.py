"""Incremental jobs: stream ingest with quarantine, a streaming report, and upserts.

Every stream runs ``foreachBatch`` with idempotent writes: batch ``N`` writes only its own
folder ``batch=N`` (overwritten if the batch is replayed after a failure) and removes repeats
against the earlier batches, so a restart from the checkpoint neither loses nor repeats rows.
"""
