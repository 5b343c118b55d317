"""Music catalog built from raw pages of paginated search results."""
