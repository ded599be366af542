"""Entity resolution for students registered more than once under different IDs."""
