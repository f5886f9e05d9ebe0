"""Customer review selection, tokenization and similarity search."""
