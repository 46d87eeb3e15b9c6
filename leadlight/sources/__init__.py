"""Readers and writers for the tables, files and services used in lead scoring."""
