"""End-to-end jobs composed from the operators: curation, full refresh and incremental loads."""
