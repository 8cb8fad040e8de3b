"""Reusable DataFrame operators: ranking, de-duplication, profiling, binning and models."""
