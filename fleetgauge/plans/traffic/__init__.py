"""Plans for network flows and the links derived from them."""
