"""Market-basket analysis: baskets, frequent itemsets and association rules."""
