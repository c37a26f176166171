"""Market basket analysis: item pairs, anchor items and frequent itemsets of product classes."""
