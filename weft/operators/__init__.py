"""DataFrame-to-DataFrame building blocks: text index, graph, itemsets, ordering."""
