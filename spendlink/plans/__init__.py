"""Batch jobs that compose the operators and write the results to a warehouse. All are safe to rerun."""
