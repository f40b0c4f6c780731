"""Reusable row-level column expressions shared by operators."""
