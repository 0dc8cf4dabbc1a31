"""Incrementally updated tables that can recover from an interruption at any point."""
