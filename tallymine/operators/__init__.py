"""DataFrame transformations for counting, mining, encoding, training and scoring."""
