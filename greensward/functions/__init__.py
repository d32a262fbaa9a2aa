"""Row-level functions, written as Spark SQL expressions so that they run inside the JVM.

Every function takes SQL strings, usually just column names, and returns a SQL string. Use the
result wherever Spark accepts an expression::

    zones.selectExpr("geoid", f"{position_count('geometry')} AS positions")

Strings are used instead of ``Column`` trees because these expressions have hundreds of operators,
and building each operator from Python costs a call into the JVM.
"""
