"""Jobs that build the clean stage table and remove outliers."""
