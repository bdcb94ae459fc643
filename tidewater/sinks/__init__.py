"""Sinks: Parquet targets, COPY-ready text, quarantine CSV, metrics log, JDBC."""
