"""Jobs: each reads the raw tables from a source folder, runs the operators and
stores or returns the result. Job functions take ``(spark, source_dir)``."""
