"""Dataflows composed from the operators: cleaning variants and the warehouse jobs."""
