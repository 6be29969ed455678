"""Jobs and reports, grouped by domain. Each entry point takes a SparkSession and a data directory and returns a DataFrame."""
