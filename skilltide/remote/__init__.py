"""Job postings from a remote jobs feed."""
