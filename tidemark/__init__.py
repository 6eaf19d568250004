"""Incremental sync and analysis of CRM contacts, deals and users on Spark."""

__version__ = "0.1.0"
