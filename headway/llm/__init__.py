"""Operators that prepare text corpora for training language models.

Each module holds one operator: near-duplicate and repeated-passage removal,
tokenisation, packing, quality and toxicity scoring, and preference formatting.
"""
