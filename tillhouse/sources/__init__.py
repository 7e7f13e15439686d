"""Data sources and storage: feeds, their schemas and stored tables."""
