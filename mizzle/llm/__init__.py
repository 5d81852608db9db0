"""Text, chat and embedding preprocessing for language model training.

Nothing else in mizzle imports this package, so it can be left out of an installation.
"""
