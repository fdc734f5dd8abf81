"""Table operators: DataFrame transformations parameterised by column name.

Names that begin with an underscore are reserved for temporary columns. Grouping columns (``by``) must
not collide with columns that the operator computes, such as ``n``, ``value``, ``size`` or ``rank``.
"""
