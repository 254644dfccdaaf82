"""Readers for raw tables, lookups, landed extracts and API replies."""
