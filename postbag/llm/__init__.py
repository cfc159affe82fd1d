"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
reads only the columns it specifies, so other columns cannot collide with its own; null text is
treated as empty; texts are never truncated; and empty input produces empty output.
"""
