"""End-to-end jobs, each configured by a dictionary or a JSON file passed on the command line."""
