"""Jobs over the stored tables: each reads tables from a data folder and returns a DataFrame."""
