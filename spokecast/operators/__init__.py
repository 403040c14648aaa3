"""DataFrame-to-DataFrame transformations that neither read nor write tables.

Operators expect missing values as nulls; the readers in ``spokecast.sources`` convert NaN to null.
"""
