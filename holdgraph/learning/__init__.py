"""Models that impute missing registry values and score entities."""
