"""Readers: registry tables, CSV exports, raw export lines and session views."""
