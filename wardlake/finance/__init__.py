"""Billing: revenue reports, charge reviews and tables updated incrementally from change feeds."""
