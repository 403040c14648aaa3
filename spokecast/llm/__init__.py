"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. Unless stated otherwise, an operator reads
only its documented columns, ignores extra columns regardless of their names, and returns an empty
result for empty input. Nothing else in the library depends on this package.
"""
