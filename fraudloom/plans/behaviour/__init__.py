"""Card usage patterns over time and per-payment deviations from them."""
