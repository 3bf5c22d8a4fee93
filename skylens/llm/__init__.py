"""Operators for preparing text and embedding corpora: packing, tokenizing, filters, fingerprints, de-duplication, archives and vector search."""
