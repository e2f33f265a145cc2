"""Transform raw records into typed listings, the star schema and physical flights."""
