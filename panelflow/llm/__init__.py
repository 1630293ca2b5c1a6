"""Text preprocessing for language-model training: extract, filter, deduplicate, mask, score and tokenize.

The rest of the library does not depend on this package.
"""
