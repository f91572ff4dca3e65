"""Reusable column expressions shared by all jobs."""
