"""Readers and writers for shop tables, CSV and XML files, and versioned outputs."""
