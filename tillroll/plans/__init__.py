"""Whole jobs: the batch run from stored sources and the run from landing files."""
