"""Structured Streaming jobs: continuous feed ingest and history/mart maintenance.

All three read a file source with a declared schema, process micro-batches in
``foreachBatch`` with writes that are idempotent per batch, and keep their
progress in a checkpoint folder, so a restart resumes without loss or repeats.
``available_now`` processes everything available and then stops.
"""
