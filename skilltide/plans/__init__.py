"""Jobs that span all sources: refreshing the lake and exporting it to a database."""
