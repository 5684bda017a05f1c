"""Jobs users run. Each ``(spark, data_dir)`` function reads the tables of ``data_dir`` and returns a lazy DataFrame."""
