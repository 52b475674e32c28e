"""Reports on the star schema: availability, listings, hosts, prices, reviews and revenue."""
