"""Readers and writers for numeric text files, typed input tables and restartable output tables."""
