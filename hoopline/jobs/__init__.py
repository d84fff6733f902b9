"""Batch jobs that update the warehouse or publish results. All are safe to rerun if interrupted."""
