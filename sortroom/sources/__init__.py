"""Readers for mail, linked files, ledgers, configuration and campaign statistics."""
