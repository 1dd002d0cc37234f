"""Prepare crawled text for training language models: extract, filter, deduplicate, mix and pack.

Nothing else in the library depends on this package.
"""
