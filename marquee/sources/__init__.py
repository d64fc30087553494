"""Readers for staged tables, CSV records, landed JSON files and the lookup service."""
