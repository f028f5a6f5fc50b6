"""The bronze, silver and gold layers, and the rebuild that runs them in order."""
