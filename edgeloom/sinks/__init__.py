"""Sinks for destinations other than the graph store. Sinks never overwrite or delete existing files."""
