"""Models trained on payment data using Spark MLlib and aggregations."""
