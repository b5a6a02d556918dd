"""Readers for delimited state files, report trees, JSON staging and databases."""
