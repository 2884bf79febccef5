"""Readers for the service's tables, upload bodies and export archives."""
