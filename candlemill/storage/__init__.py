"""Storage for job output: the landing zone and the warehouse tables."""
