"""The bronze, silver and gold layers, and the workflow that refreshes them."""
