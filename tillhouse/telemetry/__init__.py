"""Audit logging, the refresh event log and platform health reports."""
