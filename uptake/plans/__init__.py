"""End-to-end jobs. Each public function takes ``(spark, source_dir)`` and returns a DataFrame."""
