"""Text corpus preprocessing for language model training.

Spark handles partitioning, shuffles and joins; NumPy processes one bounded batch at a time within
each task. Nothing else in the library imports this package.
"""
