"""Batch jobs. Each reads from the given input paths and writes named tables to an output folder."""
