"""Readers and writers for click files, model stores, predictions and updatable tables."""
