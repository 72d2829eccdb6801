"""Pipelines that load sales from sheets through Bronze and Silver into the Gold star schema."""
