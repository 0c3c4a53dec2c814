"""Pipelines that chain the operators and write the warehouse tables."""
