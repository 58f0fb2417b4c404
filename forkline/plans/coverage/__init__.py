"""Delivery coverage between diners and restaurants, and the analyses built on it."""
