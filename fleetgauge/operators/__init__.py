"""DataFrame transformations for meter readings, flows and the inventory."""
