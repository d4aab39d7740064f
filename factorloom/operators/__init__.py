"""DataFrame operators for cleaning, encoding, splitting, evaluation, ranking and model explanation."""
