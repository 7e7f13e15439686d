"""Outbound data exports: metrics for external benchmarking and master data keys."""
