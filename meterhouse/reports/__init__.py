"""Fleet reports, site and asset lookups, and the site dashboard."""
