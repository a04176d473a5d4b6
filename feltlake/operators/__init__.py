"""DataFrame transformations for ingesting, shredding and validating hand histories."""
