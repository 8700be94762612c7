"""Reusable building blocks of the jobs."""
