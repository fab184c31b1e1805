"""Readers and writers for data folders, raw CSV files, score files and persisted state."""
