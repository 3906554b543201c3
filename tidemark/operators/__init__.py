"""Reusable relational operators: keep-latest, upsert, top-k, period tagging."""
