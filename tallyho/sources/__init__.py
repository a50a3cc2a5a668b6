"""Readers for the input tables and files, and the text sinks the jobs write."""
