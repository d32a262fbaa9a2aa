"""Generic DataFrame transformations with no tract- or park-specific logic.

A *layer* is a DataFrame with a ``geometry`` column (see ``greensward.functions.geometry``).
Column names that begin with an underscore are reserved for the operators' intermediate values.
"""
