"""Advertised salaries per job category and country: monthly averages and histograms."""
