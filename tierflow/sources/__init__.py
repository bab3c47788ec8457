"""Readers and writers: Parquet tables, topic envelopes (Kafka or files) and JDBC."""
