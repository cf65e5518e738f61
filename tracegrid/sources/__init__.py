"""Readers for tables, analyzer logs, published files and configuration sheets."""
