"""DataFrame-to-DataFrame building blocks: running totals, the trailing-window sweep,
micro-batch plans, greedy spacing, record parsing and landing-file cleaning."""
