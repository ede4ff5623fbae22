"""Batch jobs. Each reads input paths, writes to an output directory and returns its main result."""
