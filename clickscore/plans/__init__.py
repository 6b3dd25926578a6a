"""Batch jobs. Each takes its input, model store and output directories as arguments."""
