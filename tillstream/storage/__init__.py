"""Storage for job output: Parquet tables and topics in a folder shared by the whole cluster."""
