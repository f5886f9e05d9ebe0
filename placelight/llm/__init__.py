"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Each operator reads only the specified columns,
so other input columns never collide with its internal column names.
"""
