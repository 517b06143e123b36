"""Structured Streaming jobs over archive and landing files.

Every stream keeps a checkpoint next to its output, so a restart after a stop neither loses
nor repeats rows, and every ``foreachBatch`` sink overwrites only its own batch's partition,
so a replayed micro-batch rewrites the same files instead of adding them twice.
"""
