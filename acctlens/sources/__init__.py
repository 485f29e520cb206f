"""Readers for transfers, account lists, rates and feature specs, and writers for job output."""
