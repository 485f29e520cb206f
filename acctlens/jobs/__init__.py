"""End-to-end jobs. Each takes its inputs as paths or DataFrames and writes to an output folder."""
