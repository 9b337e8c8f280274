"""Readers for Parquet folders, Kafka topics, the source database and the schema registry."""
