"""Models trained on physical flights. Data stays distributed; only coefficients are collected."""
