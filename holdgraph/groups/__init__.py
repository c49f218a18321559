"""Corporate groups: label propagation, the five membership rules and the people linking companies."""
