"""Read tables and raw input files, and write results, on any Hadoop-compatible file system."""
