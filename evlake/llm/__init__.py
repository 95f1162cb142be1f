"""Preparation of training text: packing, deduplication, decontamination, scoring, extraction."""
