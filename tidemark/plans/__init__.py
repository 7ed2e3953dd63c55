"""Pipeline jobs. Each takes a SparkSession, an input directory and a lake root, and returns its main table."""
