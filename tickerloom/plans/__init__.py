"""End-to-end batch jobs. Each takes its sources as DataFrames, writes its targets and is safe to rerun."""
