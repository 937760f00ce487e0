"""Jobs that prepare text for training language models: filtering, deduplication, mixing, search and tokenization.

Nothing else in the library depends on this package.
"""
