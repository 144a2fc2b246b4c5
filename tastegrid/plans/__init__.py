"""Query plan patterns shared by the operators: checkpoints, skew-safe joins, ranking, tiling, tree reduction."""
