"""Readers and the cleaning job: quote feeds in two dialects and the province list."""
