"""Readers for the record tables, activity fetches and export archives."""
