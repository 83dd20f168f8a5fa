"""Report and load jobs: each takes a SparkSession and the input folder."""
