"""Readers: warehouse tables, text trees, CSV tables, sequences, JDBC and streams."""
