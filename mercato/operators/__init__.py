"""Reusable DataFrame operators: dedup, rollups, dense keys, checks, sketches, scans."""
