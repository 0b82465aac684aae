"""Patient privacy: erasure requests and publication of pseudonymized visits."""
