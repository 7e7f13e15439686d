"""Access control: row-level security by territory and PII column masking."""
