"""Column builders: pure expressions over account or application columns.

They are shared by the batch layers, table scoring and the scoring stream, so
a feature has one definition wherever it is computed.
"""
