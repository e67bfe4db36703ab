"""Order warehouse jobs. Each takes a Spark session and a directory path and returns a DataFrame."""
