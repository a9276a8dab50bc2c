"""Readers and writers for delivered files, the archive and the store's tables."""
