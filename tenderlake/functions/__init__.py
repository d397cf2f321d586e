"""Column-level functions: parsing of raw text cells and notice-specific cleaning."""
