"""Column expressions and scalar helpers. Malformed values become null instead of failing the job."""
