"""Preparation of training data for language models: filters, near-duplicate
detection, nearest-neighbour search, mixing, chat formatting and tokenisation."""
