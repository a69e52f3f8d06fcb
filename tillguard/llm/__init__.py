"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, null text is
treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, texts are never truncated, and an empty
input table produces an empty result.
"""
