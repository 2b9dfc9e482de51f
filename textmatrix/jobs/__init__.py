"""End-to-end jobs that write their results to an output path."""
