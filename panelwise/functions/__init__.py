"""Column expressions composed from Spark's built-in functions.

Arguments are column names or SQL expressions. Most helpers are applied to six brackets or 14 shares
at a time, and a SQL string takes a single JVM call regardless of the expression's size.
"""
