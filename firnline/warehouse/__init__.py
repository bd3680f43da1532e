"""The warehouse of locations, sensors and readings: validation rules, loaders and published views."""
