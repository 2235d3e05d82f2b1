"""Entity resolution: identify patient records that belong to the same person."""
