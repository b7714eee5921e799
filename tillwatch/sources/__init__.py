"""Schema definitions, and the readers and writers that enforce them."""
