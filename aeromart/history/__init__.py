"""Change tracking and attribute recovery based on the full polling history."""
