"""Readers and writers for raw tables, saved API pages, uploaded files and published tables."""
