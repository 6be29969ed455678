"""Code lookup tables: load reference files and resolve mappings across releases."""
