"""Reading and writing tables: layer storage, raw exports, sheet exports and CSV."""
