"""Code repositories found by searching for a technology, with their stars and forks."""
