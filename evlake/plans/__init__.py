"""Multi-step jobs: the row-grain star, the normalized model, ingest pipelines."""
