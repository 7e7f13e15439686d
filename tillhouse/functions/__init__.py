"""Column expressions that are independent of session time zone and ANSI mode and never raise on malformed strings."""
