"""End-to-end batch jobs that take DataFrames or paths and write tables to an output directory."""
