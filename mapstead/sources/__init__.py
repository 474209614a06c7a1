"""Readers for releases and raw tables, and atomic writers for tables and extracts."""
