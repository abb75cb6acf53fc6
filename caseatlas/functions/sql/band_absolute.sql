SELECT id, confirmed, death,
  len(list_filter([100, 1000, 5000, 10000], lambda t: confirmed >= t))::INTEGER AS confirmed_band,
  len(list_filter([10, 100, 500, 1000], lambda t: death >= t))::INTEGER AS death_band
FROM regional_based
