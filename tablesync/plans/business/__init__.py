"""The catalog's merge operations, applied to regular business tables with their own keys."""
