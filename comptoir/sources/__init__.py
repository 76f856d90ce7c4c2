"""Readers and writers: raw exports, staging tables, CSV files and the warehouse folder."""
