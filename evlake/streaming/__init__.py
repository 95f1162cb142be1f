"""Structured Streaming jobs: file-triggered loads and continuously updated rankings.

All of them keep their progress in a checkpoint folder, so a stopped and
restarted query neither loses nor repeats a file. Sinks are idempotent per
micro-batch: each batch writes its own ``load_batch=<id>`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces its
earlier output instead of adding to it.
"""
