"""End-to-end jobs that validate parameters, read input, quarantine invalid rows and write results."""
