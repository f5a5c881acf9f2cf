"""Kernels that run inside a Spark task on a single bounded batch, block or tile."""
