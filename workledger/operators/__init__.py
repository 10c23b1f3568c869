"""Reusable DataFrame-to-DataFrame steps shared by the jobs in ``plans``."""
