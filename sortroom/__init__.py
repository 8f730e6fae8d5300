"""Sortroom ingests emailed reports into warehouse tables and builds reports from campaign statistics."""

__version__ = "0.1.0"
