"""The VM connection graph: per-VM neighbourhoods and whole-graph metrics."""
