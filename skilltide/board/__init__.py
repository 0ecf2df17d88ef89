"""Adverts scraped from a job board."""
