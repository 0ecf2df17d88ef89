"""The star schema that integrates the sources, and cross-source reports."""
