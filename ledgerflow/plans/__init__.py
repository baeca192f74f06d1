"""Jobs over the input tables, each taking (spark, base_dir) and returning a DataFrame."""
