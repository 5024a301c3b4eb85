"""Declared tables, landing of new loads, export and refresh."""
