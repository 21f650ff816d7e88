"""Reusable DataFrame building blocks: cleaning, keyed merges, ordering, matching and grouping."""
