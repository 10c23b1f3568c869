"""Readers of the stored HR tables and CSV exports, and writers of job outputs."""
