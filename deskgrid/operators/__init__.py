"""Reusable relational building blocks of the jobs."""
