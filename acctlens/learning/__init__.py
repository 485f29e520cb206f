"""Supervised and unsupervised learning on feature tables with MLlib."""
