"""Reusable relational and graph operators."""
