"""Composed jobs: each reads the registry tables from a folder, runs its operators and writes its layers."""
