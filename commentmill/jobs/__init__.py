"""Batch jobs: entry points that take locations, write their outputs and return a report."""
