"""Reusable table operators: grouped statistics and top-k (``aggregates``),
latest value per key and size-checked broadcast joins (``lookup``), file-order
positions and running values that never gather a table or heavy key into one
task (``positions``), file-order train/test splits (``splits``), iterative
graph algorithms (``graph``), estimates of how far nodes reach (``reach``)
and the best items of a factor model (``recommend``)."""
