"""Readers for the warehouse tables, ledger tables and JDBC databases."""
