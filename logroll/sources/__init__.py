"""Readers for the inputs of the jobs: Parquet tables, text files, JDBC and Kafka."""
