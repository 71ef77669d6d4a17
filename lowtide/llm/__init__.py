"""Text preprocessing for language model training: extraction, scoring, deduplication, mixing and tokenization.

The rest of Lowtide does not depend on this package.
"""
