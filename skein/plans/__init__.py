"""Jobs of (spark, base_dir): raw tables in, one answer out."""
