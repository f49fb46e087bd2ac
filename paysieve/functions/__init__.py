"""Column expressions that use only Spark's built-in functions.

They take and return Spark SQL strings, so DataFrame code and published SQL views share one definition.
None of them depends on the session time zone or on ANSI mode.
"""
