"""Writing targets: the warehouse layout, copy jobs and row-level loads."""
