"""The containment hierarchy of sites, buildings and assets."""
