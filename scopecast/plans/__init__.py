"""End-to-end jobs.  Each public job takes ``(spark, base_dir)``, reads the
input tables under ``base_dir`` and returns a DataFrame."""
