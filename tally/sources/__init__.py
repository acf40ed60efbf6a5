"""Typed readers and writers for ledger tables, balance stores and account documents."""
