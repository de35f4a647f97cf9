"""Composed jobs and reports, and one (spark, folder) entry point per named query."""
