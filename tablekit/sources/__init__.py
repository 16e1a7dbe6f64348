"""Readers and writers: tables, files, catalogs and databases."""
