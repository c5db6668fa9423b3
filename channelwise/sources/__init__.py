"""Readers for staged exports, CSV files and JDBC tables; writers and storage helpers."""
