"""Audit log queries for monitoring pipeline health and past incidents."""
