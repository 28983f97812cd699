"""Jobs: each is a function of (spark, tables_dir) that reads the stored
topic archives and tables under ``tables_dir`` and returns a DataFrame."""
