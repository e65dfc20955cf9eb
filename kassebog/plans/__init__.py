"""Pipeline jobs. Each reads and transforms its input, commits its output and reports the result."""
