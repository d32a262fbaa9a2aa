"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same input handling rules:

- Rows with a null id are dropped, since no result could reference them.
- Documents, pages and vectors are deduplicated by id, keeping the maximum content value.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Only the named input columns are read, so other columns cannot collide with output columns.

Nothing else in the library imports this package.
"""
