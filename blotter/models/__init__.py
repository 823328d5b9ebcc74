"""Arrest classifiers: feature steps, training, tuning and the untuned baseline (MLlib)."""
