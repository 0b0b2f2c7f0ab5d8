"""Reusable DataFrame transformations used to build the jobs in ``vouchbook.plans``."""
