"""Jobs: each reads the clinical tables from a folder and returns a DataFrame."""
