"""Jobs that prepare text and embedding collections for training language models.

Nothing else in the library imports this package.
"""
