"""Readers for tables, files, landed text and message logs."""
