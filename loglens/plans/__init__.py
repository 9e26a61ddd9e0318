"""End-to-end jobs: each reads the tables in a data folder and returns a DataFrame."""
