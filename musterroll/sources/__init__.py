"""Readers and writers for source files, landing folders, stored tables and scratch space."""
