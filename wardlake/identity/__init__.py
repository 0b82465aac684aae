"""Entity resolution: linking registrations that belong to the same person."""
