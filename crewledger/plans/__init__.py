"""Reports and batch jobs. Each entry point takes a SparkSession and the input directory."""
