"""Analytical queries: each function takes a study's tables and returns a DataFrame.

``access`` is always the access table of ``greensward.plans.access``, freshly computed or read back
from storage. A *tract* is one of its rows.
"""
