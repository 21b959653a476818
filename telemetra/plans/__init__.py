"""Jobs over the input tables, each a function of (spark, data_dir)."""
