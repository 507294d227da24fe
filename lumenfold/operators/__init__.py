"""Reusable relational operators: global positions and top-k, keyed upserts, record helpers."""
