"""Jobs over stored tables: each reads a folder of tables and returns a DataFrame."""
