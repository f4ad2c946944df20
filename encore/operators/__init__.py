"""Reusable DataFrame operators: star-schema transforms, surrogate keys,
constraint checks, top-k, sessions, graph algorithms and sketches."""
