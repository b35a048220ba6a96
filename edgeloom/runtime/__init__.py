"""Sessions, shared folders and settings: what every job needs around its DataFrames."""
