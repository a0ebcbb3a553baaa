"""End-to-end jobs that read input tables and write their results to an output location."""
