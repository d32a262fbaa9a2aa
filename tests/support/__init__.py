"""Simple, unoptimized reference implementations and helpers for comparing library results with them."""
