"""Plans for per-VM connection graphs and the cloud-wide traffic graph."""
