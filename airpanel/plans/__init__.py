"""Jobs: each reads the raw tables of one folder and returns a result DataFrame."""
