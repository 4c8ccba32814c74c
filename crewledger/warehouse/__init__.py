"""The warehouse models: staging views, dimensions, facts, employee history and marts."""
