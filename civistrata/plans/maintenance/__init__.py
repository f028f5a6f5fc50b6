"""Jobs that modify layer tables in place, and views of the change feed."""
