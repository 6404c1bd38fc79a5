"""Batch jobs that take storage paths, run operators and publish tables atomically."""
